-- DuckDB reference for season_load; runs after the season view CTEs.
WITH audit AS (
/*include constraint_audit*/
)
SELECT 'coaches' AS table_name, CAST((SELECT COUNT(*) FROM coaches) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM audit WHERE table_name = 'coaches') AS BIGINT) AS violations, CASE WHEN (SELECT COUNT(*) FROM audit) = 0 THEN 'loaded' ELSE 'rejected' END AS status
UNION ALL
SELECT 'divisions' AS table_name, CAST((SELECT COUNT(*) FROM divisions) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM audit WHERE table_name = 'divisions') AS BIGINT) AS violations, CASE WHEN (SELECT COUNT(*) FROM audit) = 0 THEN 'loaded' ELSE 'rejected' END AS status
UNION ALL
SELECT 'event_types' AS table_name, CAST((SELECT COUNT(*) FROM event_types) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM audit WHERE table_name = 'event_types') AS BIGINT) AS violations, CASE WHEN (SELECT COUNT(*) FROM audit) = 0 THEN 'loaded' ELSE 'rejected' END AS status
UNION ALL
SELECT 'lane_types' AS table_name, CAST((SELECT COUNT(*) FROM lane_types) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM audit WHERE table_name = 'lane_types') AS BIGINT) AS violations, CASE WHEN (SELECT COUNT(*) FROM audit) = 0 THEN 'loaded' ELSE 'rejected' END AS status
UNION ALL
SELECT 'result_types' AS table_name, CAST((SELECT COUNT(*) FROM result_types) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM audit WHERE table_name = 'result_types') AS BIGINT) AS violations, CASE WHEN (SELECT COUNT(*) FROM audit) = 0 THEN 'loaded' ELSE 'rejected' END AS status
UNION ALL
SELECT 'meets' AS table_name, CAST((SELECT COUNT(*) FROM clean_meets) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM audit WHERE table_name = 'meets') AS BIGINT) AS violations, CASE WHEN (SELECT COUNT(*) FROM audit) = 0 THEN 'loaded' ELSE 'rejected' END AS status
UNION ALL
SELECT 'meet_events' AS table_name, CAST((SELECT COUNT(*) FROM clean_meet_events) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM audit WHERE table_name = 'meet_events') AS BIGINT) AS violations, CASE WHEN (SELECT COUNT(*) FROM audit) = 0 THEN 'loaded' ELSE 'rejected' END AS status
UNION ALL
SELECT 'swimmers' AS table_name, CAST((SELECT COUNT(*) FROM clean_swimmers) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM audit WHERE table_name = 'swimmers') AS BIGINT) AS violations, CASE WHEN (SELECT COUNT(*) FROM audit) = 0 THEN 'loaded' ELSE 'rejected' END AS status
UNION ALL
SELECT 'nominations' AS table_name, CAST((SELECT COUNT(*) FROM clean_nominations) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM audit WHERE table_name = 'nominations') AS BIGINT) AS violations, CASE WHEN (SELECT COUNT(*) FROM audit) = 0 THEN 'loaded' ELSE 'rejected' END AS status
UNION ALL
SELECT 'races' AS table_name, CAST((SELECT COUNT(*) FROM clean_races) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM audit WHERE table_name = 'races') AS BIGINT) AS violations, CASE WHEN (SELECT COUNT(*) FROM audit) = 0 THEN 'loaded' ELSE 'rejected' END AS status
UNION ALL
SELECT 'race_lanes' AS table_name, CAST((SELECT COUNT(*) FROM clean_race_lanes) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM audit WHERE table_name = 'race_lanes') AS BIGINT) AS violations, CASE WHEN (SELECT COUNT(*) FROM audit) = 0 THEN 'loaded' ELSE 'rejected' END AS status
