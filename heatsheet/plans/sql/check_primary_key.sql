-- DuckDB reference for check_primary_key; runs after the season view CTEs.
SELECT 'coaches' AS table_name, CAST(coachID AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM coaches GROUP BY coachID HAVING coachID IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'divisions' AS table_name, CAST(divisionID AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM divisions GROUP BY divisionID HAVING divisionID IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'event_types' AS table_name, CAST(eventTypeID AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM event_types GROUP BY eventTypeID HAVING eventTypeID IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'lane_types' AS table_name, CAST(laneTypeID AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM lane_types GROUP BY laneTypeID HAVING laneTypeID IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'result_types' AS table_name, CAST(resultTypeID AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM result_types GROUP BY resultTypeID HAVING resultTypeID IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'meets' AS table_name, CAST(racemeetInstanceID AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM clean_meets GROUP BY racemeetInstanceID HAVING racemeetInstanceID IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'meet_events' AS table_name, CAST(racemeetEventInstanceID AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM clean_meet_events GROUP BY racemeetEventInstanceID HAVING racemeetEventInstanceID IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'swimmers' AS table_name, CAST(swimmerID AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM clean_swimmers GROUP BY swimmerID HAVING swimmerID IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'nominations' AS table_name, CAST(nominationInstanceID AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM clean_nominations GROUP BY nominationInstanceID HAVING nominationInstanceID IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'races' AS table_name, CAST(raceInstanceID AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM clean_races GROUP BY raceInstanceID HAVING raceInstanceID IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'race_lanes' AS table_name, CAST(raceLaneInstanceID AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows FROM clean_race_lanes GROUP BY raceLaneInstanceID HAVING raceLaneInstanceID IS NULL OR COUNT(*) > 1
