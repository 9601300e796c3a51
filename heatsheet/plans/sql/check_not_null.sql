-- DuckDB reference for check_not_null; runs after the season view CTEs.
SELECT 'coaches' AS table_name, 'coachID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM coaches WHERE coachID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'coaches' AS table_name, 'firstName' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM coaches WHERE firstName IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'coaches' AS table_name, 'lastName' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM coaches WHERE lastName IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'coaches' AS table_name, 'employeeStartDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM coaches WHERE employeeStartDate IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'divisions' AS table_name, 'divisionID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM divisions WHERE divisionID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'divisions' AS table_name, 'age' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM divisions WHERE age IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'divisions' AS table_name, 'gender' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM divisions WHERE gender IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'divisions' AS table_name, 'coachID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM divisions WHERE coachID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'event_types' AS table_name, 'eventTypeID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM event_types WHERE eventTypeID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'event_types' AS table_name, 'eventDescription' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM event_types WHERE eventDescription IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'event_types' AS table_name, 'strokeType' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM event_types WHERE strokeType IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'event_types' AS table_name, 'distancePerLeg' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM event_types WHERE distancePerLeg IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'event_types' AS table_name, 'numberOfLegs' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM event_types WHERE numberOfLegs IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'event_types' AS table_name, 'individualOrMedley' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM event_types WHERE individualOrMedley IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'lane_types' AS table_name, 'laneTypeID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM lane_types WHERE laneTypeID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'lane_types' AS table_name, 'laneNumber' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM lane_types WHERE laneNumber IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'result_types' AS table_name, 'resultTypeID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM result_types WHERE resultTypeID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'result_types' AS table_name, 'positionResult' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM result_types WHERE positionResult IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'result_types' AS table_name, 'points' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM result_types WHERE points IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'meets' AS table_name, 'racemeetInstanceID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_meets WHERE racemeetInstanceID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'meets' AS table_name, 'weekOfCompetition' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_meets WHERE weekOfCompetition IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'meets' AS table_name, 'racemeetDate' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_meets WHERE racemeetDate IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'meets' AS table_name, 'startTime' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_meets WHERE startTime IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'meet_events' AS table_name, 'racemeetEventInstanceID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_meet_events WHERE racemeetEventInstanceID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'meet_events' AS table_name, 'startTime' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_meet_events WHERE startTime IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'meet_events' AS table_name, 'racemeetInstanceID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_meet_events WHERE racemeetInstanceID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'meet_events' AS table_name, 'eventTypeID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_meet_events WHERE eventTypeID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'swimmers' AS table_name, 'swimmerID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_swimmers WHERE swimmerID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'swimmers' AS table_name, 'firstName' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_swimmers WHERE firstName IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'swimmers' AS table_name, 'lastName' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_swimmers WHERE lastName IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'swimmers' AS table_name, 'dob' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_swimmers WHERE dob IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'swimmers' AS table_name, 'age' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_swimmers WHERE age IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'swimmers' AS table_name, 'gender' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_swimmers WHERE gender IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'swimmers' AS table_name, 'divisionID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_swimmers WHERE divisionID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'nominations' AS table_name, 'nominationInstanceID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_nominations WHERE nominationInstanceID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'nominations' AS table_name, 'dateNominated' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_nominations WHERE dateNominated IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'nominations' AS table_name, 'racemeetEventInstanceID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_nominations WHERE racemeetEventInstanceID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'nominations' AS table_name, 'swimmerID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_nominations WHERE swimmerID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'nominations' AS table_name, 'row_no' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_nominations WHERE row_no IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'races' AS table_name, 'raceInstanceID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_races WHERE raceInstanceID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'races' AS table_name, 'startTime' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_races WHERE startTime IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'races' AS table_name, 'poolLocation' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_races WHERE poolLocation IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'races' AS table_name, 'divisionID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_races WHERE divisionID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'races' AS table_name, 'racemeetEventInstanceID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_races WHERE racemeetEventInstanceID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'race_lanes' AS table_name, 'raceLaneInstanceID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_race_lanes WHERE raceLaneInstanceID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'race_lanes' AS table_name, 'raceInstanceID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_race_lanes WHERE raceInstanceID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'race_lanes' AS table_name, 'laneTypeID' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_race_lanes WHERE laneTypeID IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'race_lanes' AS table_name, 'row_no' AS column_name, CAST(COUNT(*) AS BIGINT) AS null_rows FROM clean_race_lanes WHERE row_no IS NULL HAVING COUNT(*) > 0
