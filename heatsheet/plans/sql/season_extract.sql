-- DuckDB reference for season_extract; runs after the season view CTEs.
SELECT 'coaches' AS table_name, CAST((SELECT COUNT(*) FROM coaches) AS BIGINT) AS rows_in, CAST((SELECT COUNT(*) FROM coaches) AS BIGINT) AS rows_out, CAST(0 AS BIGINT) AS values_changed, CAST(0 AS BIGINT) AS rows_cleared, CAST((SELECT COUNT(*) FROM coaches) - (SELECT COUNT(*) FROM coaches) AS BIGINT) AS rows_dropped
UNION ALL
SELECT 'divisions' AS table_name, CAST((SELECT COUNT(*) FROM divisions) AS BIGINT) AS rows_in, CAST((SELECT COUNT(*) FROM divisions) AS BIGINT) AS rows_out, CAST(0 AS BIGINT) AS values_changed, CAST(0 AS BIGINT) AS rows_cleared, CAST((SELECT COUNT(*) FROM divisions) - (SELECT COUNT(*) FROM divisions) AS BIGINT) AS rows_dropped
UNION ALL
SELECT 'event_types' AS table_name, CAST((SELECT COUNT(*) FROM event_types) AS BIGINT) AS rows_in, CAST((SELECT COUNT(*) FROM event_types) AS BIGINT) AS rows_out, CAST(0 AS BIGINT) AS values_changed, CAST(0 AS BIGINT) AS rows_cleared, CAST((SELECT COUNT(*) FROM event_types) - (SELECT COUNT(*) FROM event_types) AS BIGINT) AS rows_dropped
UNION ALL
SELECT 'lane_types' AS table_name, CAST((SELECT COUNT(*) FROM lane_types) AS BIGINT) AS rows_in, CAST((SELECT COUNT(*) FROM lane_types) AS BIGINT) AS rows_out, CAST(0 AS BIGINT) AS values_changed, CAST(0 AS BIGINT) AS rows_cleared, CAST((SELECT COUNT(*) FROM lane_types) - (SELECT COUNT(*) FROM lane_types) AS BIGINT) AS rows_dropped
UNION ALL
SELECT 'result_types' AS table_name, CAST((SELECT COUNT(*) FROM result_types) AS BIGINT) AS rows_in, CAST((SELECT COUNT(*) FROM result_types) AS BIGINT) AS rows_out, CAST(0 AS BIGINT) AS values_changed, CAST(0 AS BIGINT) AS rows_cleared, CAST((SELECT COUNT(*) FROM result_types) - (SELECT COUNT(*) FROM result_types) AS BIGINT) AS rows_dropped
UNION ALL
SELECT 'meets' AS table_name, CAST((SELECT COUNT(*) FROM meets) AS BIGINT) AS rows_in, CAST((SELECT COUNT(*) FROM clean_meets) AS BIGINT) AS rows_out, CAST((SELECT COUNT(*) FROM meets a JOIN clean_meets b ON a.racemeetInstanceID = b.racemeetInstanceID WHERE a.startTime IS DISTINCT FROM b.startTime) AS BIGINT) AS values_changed, CAST(0 AS BIGINT) AS rows_cleared, CAST((SELECT COUNT(*) FROM meets) - (SELECT COUNT(*) FROM clean_meets) AS BIGINT) AS rows_dropped
UNION ALL
SELECT 'meet_events' AS table_name, CAST((SELECT COUNT(*) FROM meet_events) AS BIGINT) AS rows_in, CAST((SELECT COUNT(*) FROM clean_meet_events) AS BIGINT) AS rows_out, CAST((SELECT COUNT(*) FROM meet_events a JOIN clean_meet_events b ON a.racemeetEventInstanceID = b.racemeetEventInstanceID WHERE a.startTime IS DISTINCT FROM b.startTime) AS BIGINT) AS values_changed, CAST(0 AS BIGINT) AS rows_cleared, CAST((SELECT COUNT(*) FROM meet_events) - (SELECT COUNT(*) FROM clean_meet_events) AS BIGINT) AS rows_dropped
UNION ALL
SELECT 'swimmers' AS table_name, CAST((SELECT COUNT(*) FROM swimmers) AS BIGINT) AS rows_in, CAST((SELECT COUNT(*) FROM clean_swimmers) AS BIGINT) AS rows_out, CAST(0 AS BIGINT) AS values_changed, CAST(0 AS BIGINT) AS rows_cleared, CAST((SELECT COUNT(*) FROM swimmers) - (SELECT COUNT(*) FROM clean_swimmers) AS BIGINT) AS rows_dropped
UNION ALL
SELECT 'nominations' AS table_name, CAST((SELECT COUNT(*) FROM nominations) AS BIGINT) AS rows_in, CAST((SELECT COUNT(*) FROM clean_nominations) AS BIGINT) AS rows_out, CAST((SELECT COUNT(*) FILTER (WHERE raw_swimmerID IS DISTINCT FROM swimmerID) FROM repaired_nominations) + (SELECT COUNT(*) FROM nominations n JOIN repaired_nominations r ON n.row_no = r.row_no AND n.nominationInstanceID = r.nominationInstanceID WHERE n.dateNominated IS DISTINCT FROM r.dateNominated) AS BIGINT) AS values_changed, CAST(0 AS BIGINT) AS rows_cleared, CAST((SELECT COUNT(*) FROM nominations) - (SELECT COUNT(*) FROM clean_nominations) AS BIGINT) AS rows_dropped
UNION ALL
SELECT 'races' AS table_name, CAST((SELECT COUNT(*) FROM races) AS BIGINT) AS rows_in, CAST((SELECT COUNT(*) FROM clean_races) AS BIGINT) AS rows_out, CAST((SELECT COUNT(*) FROM races a JOIN clean_races b ON a.raceInstanceID = b.raceInstanceID WHERE a.startTime IS DISTINCT FROM b.startTime) AS BIGINT) AS values_changed, CAST(0 AS BIGINT) AS rows_cleared, CAST((SELECT COUNT(*) FROM races) - (SELECT COUNT(*) FROM clean_races) AS BIGINT) AS rows_dropped
UNION ALL
SELECT 'race_lanes' AS table_name, CAST((SELECT COUNT(*) FROM race_lanes) AS BIGINT) AS rows_in, CAST((SELECT COUNT(*) FROM clean_race_lanes) AS BIGINT) AS rows_out, CAST(0 AS BIGINT) AS values_changed, CAST((SELECT COUNT(*) FROM flagged_lanes WHERE cleared) AS BIGINT) AS rows_cleared, CAST((SELECT COUNT(*) FROM race_lanes) - (SELECT COUNT(*) FROM clean_race_lanes) AS BIGINT) AS rows_dropped
