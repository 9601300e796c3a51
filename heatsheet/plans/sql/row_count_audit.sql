-- DuckDB reference for row_count_audit; runs after the season view CTEs.
SELECT 'coaches' AS entity, CAST((SELECT COUNT(*) FROM coaches) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM coaches) AS BIGINT) AS expected
UNION ALL
SELECT 'divisions' AS entity, CAST((SELECT COUNT(*) FROM divisions) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM divisions) AS BIGINT) AS expected
UNION ALL
SELECT 'event_types' AS entity, CAST((SELECT COUNT(*) FROM event_types) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM event_types) AS BIGINT) AS expected
UNION ALL
SELECT 'lane_types' AS entity, CAST((SELECT COUNT(*) FROM lane_types) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM lane_types) AS BIGINT) AS expected
UNION ALL
SELECT 'result_types' AS entity, CAST((SELECT COUNT(*) FROM result_types) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM result_types) AS BIGINT) AS expected
UNION ALL
SELECT 'meets' AS entity, CAST((SELECT COUNT(*) FROM clean_meets) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM meets) AS BIGINT) AS expected
UNION ALL
SELECT 'meet_events' AS entity, CAST((SELECT COUNT(*) FROM clean_meet_events) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM meet_events) AS BIGINT) AS expected
UNION ALL
SELECT 'swimmers' AS entity, CAST((SELECT COUNT(*) FROM clean_swimmers) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM swimmers) AS BIGINT) AS expected
UNION ALL
SELECT 'nominations' AS entity, CAST((SELECT COUNT(*) FROM clean_nominations) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM nominations) AS BIGINT) AS expected
UNION ALL
SELECT 'races' AS entity, CAST((SELECT COUNT(*) FROM clean_races) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM races) AS BIGINT) AS expected
UNION ALL
SELECT 'race_lanes' AS entity, CAST((SELECT COUNT(*) FROM clean_race_lanes) AS BIGINT) AS rows, CAST((SELECT COUNT(*) FROM race_lanes) AS BIGINT) AS expected
