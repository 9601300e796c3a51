-- DuckDB reference for check_foreign_keys; runs after the season view CTEs.
SELECT 'divisions' AS child_table, 'coachID' AS child_column, CAST(c.divisionID AS VARCHAR) AS row_key, CAST(c.coachID AS VARCHAR) AS missing_value FROM divisions c WHERE c.coachID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM coaches p WHERE p.coachID = c.coachID)
UNION ALL
SELECT 'meet_events' AS child_table, 'racemeetInstanceID' AS child_column, CAST(c.racemeetEventInstanceID AS VARCHAR) AS row_key, CAST(c.racemeetInstanceID AS VARCHAR) AS missing_value FROM clean_meet_events c WHERE c.racemeetInstanceID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_meets p WHERE p.racemeetInstanceID = c.racemeetInstanceID)
UNION ALL
SELECT 'meet_events' AS child_table, 'eventTypeID' AS child_column, CAST(c.racemeetEventInstanceID AS VARCHAR) AS row_key, CAST(c.eventTypeID AS VARCHAR) AS missing_value FROM clean_meet_events c WHERE c.eventTypeID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM event_types p WHERE p.eventTypeID = c.eventTypeID)
UNION ALL
SELECT 'swimmers' AS child_table, 'divisionID' AS child_column, CAST(c.swimmerID AS VARCHAR) AS row_key, CAST(c.divisionID AS VARCHAR) AS missing_value FROM clean_swimmers c WHERE c.divisionID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM divisions p WHERE p.divisionID = c.divisionID)
UNION ALL
SELECT 'nominations' AS child_table, 'racemeetEventInstanceID' AS child_column, CAST(c.nominationInstanceID AS VARCHAR) AS row_key, CAST(c.racemeetEventInstanceID AS VARCHAR) AS missing_value FROM clean_nominations c WHERE c.racemeetEventInstanceID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_meet_events p WHERE p.racemeetEventInstanceID = c.racemeetEventInstanceID)
UNION ALL
SELECT 'nominations' AS child_table, 'swimmerID' AS child_column, CAST(c.nominationInstanceID AS VARCHAR) AS row_key, CAST(c.swimmerID AS VARCHAR) AS missing_value FROM clean_nominations c WHERE c.swimmerID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_swimmers p WHERE p.swimmerID = c.swimmerID)
UNION ALL
SELECT 'races' AS child_table, 'divisionID' AS child_column, CAST(c.raceInstanceID AS VARCHAR) AS row_key, CAST(c.divisionID AS VARCHAR) AS missing_value FROM clean_races c WHERE c.divisionID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM divisions p WHERE p.divisionID = c.divisionID)
UNION ALL
SELECT 'races' AS child_table, 'racemeetEventInstanceID' AS child_column, CAST(c.raceInstanceID AS VARCHAR) AS row_key, CAST(c.racemeetEventInstanceID AS VARCHAR) AS missing_value FROM clean_races c WHERE c.racemeetEventInstanceID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_meet_events p WHERE p.racemeetEventInstanceID = c.racemeetEventInstanceID)
UNION ALL
SELECT 'race_lanes' AS child_table, 'raceInstanceID' AS child_column, CAST(c.raceLaneInstanceID AS VARCHAR) AS row_key, CAST(c.raceInstanceID AS VARCHAR) AS missing_value FROM clean_race_lanes c WHERE c.raceInstanceID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_races p WHERE p.raceInstanceID = c.raceInstanceID)
UNION ALL
SELECT 'race_lanes' AS child_table, 'laneTypeID' AS child_column, CAST(c.raceLaneInstanceID AS VARCHAR) AS row_key, CAST(c.laneTypeID AS VARCHAR) AS missing_value FROM clean_race_lanes c WHERE c.laneTypeID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lane_types p WHERE p.laneTypeID = c.laneTypeID)
UNION ALL
SELECT 'race_lanes' AS child_table, 'swimmerID' AS child_column, CAST(c.raceLaneInstanceID AS VARCHAR) AS row_key, CAST(c.swimmerID AS VARCHAR) AS missing_value FROM clean_race_lanes c WHERE c.swimmerID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_swimmers p WHERE p.swimmerID = c.swimmerID)
UNION ALL
SELECT 'race_lanes' AS child_table, 'resultTypeID' AS child_column, CAST(c.raceLaneInstanceID AS VARCHAR) AS row_key, CAST(c.resultTypeID AS VARCHAR) AS missing_value FROM clean_race_lanes c WHERE c.resultTypeID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM result_types p WHERE p.resultTypeID = c.resultTypeID)
