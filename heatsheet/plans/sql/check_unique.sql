-- DuckDB reference for check_unique; runs after the season view CTEs.
SELECT 'lane_types' AS table_name, 'laneNumber' AS rule, CAST(laneNumber AS VARCHAR) AS key_1, CAST(NULL AS VARCHAR) AS key_2, CAST(COUNT(*) AS BIGINT) AS rows FROM lane_types WHERE laneNumber IS NOT NULL GROUP BY laneNumber HAVING COUNT(*) > 1
UNION ALL
SELECT 'nominations' AS table_name, 'swimmerID,racemeetEventInstanceID' AS rule, CAST(swimmerID AS VARCHAR) AS key_1, CAST(racemeetEventInstanceID AS VARCHAR) AS key_2, CAST(COUNT(*) AS BIGINT) AS rows FROM clean_nominations WHERE swimmerID IS NOT NULL AND racemeetEventInstanceID IS NOT NULL GROUP BY swimmerID, racemeetEventInstanceID HAVING COUNT(*) > 1
UNION ALL
SELECT 'race_lanes' AS table_name, 'raceInstanceID,swimmerID' AS rule, CAST(raceInstanceID AS VARCHAR) AS key_1, CAST(swimmerID AS VARCHAR) AS key_2, CAST(COUNT(*) AS BIGINT) AS rows FROM clean_race_lanes WHERE raceInstanceID IS NOT NULL AND swimmerID IS NOT NULL GROUP BY raceInstanceID, swimmerID HAVING COUNT(*) > 1
UNION ALL
SELECT 'race_lanes' AS table_name, 'raceInstanceID,laneTypeID' AS rule, CAST(raceInstanceID AS VARCHAR) AS key_1, CAST(laneTypeID AS VARCHAR) AS key_2, CAST(COUNT(*) AS BIGINT) AS rows FROM clean_race_lanes WHERE raceInstanceID IS NOT NULL AND laneTypeID IS NOT NULL GROUP BY raceInstanceID, laneTypeID HAVING COUNT(*) > 1
