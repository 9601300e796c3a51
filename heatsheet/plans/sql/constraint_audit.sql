-- DuckDB reference for constraint_audit; runs after the season view CTEs.
SELECT 'coaches' AS table_name, 'not_null:coachID' AS rule, CAST(coachID AS VARCHAR) AS row_key FROM coaches WHERE coachID IS NULL
UNION ALL
SELECT 'coaches' AS table_name, 'not_null:firstName' AS rule, CAST(coachID AS VARCHAR) AS row_key FROM coaches WHERE firstName IS NULL
UNION ALL
SELECT 'coaches' AS table_name, 'not_null:lastName' AS rule, CAST(coachID AS VARCHAR) AS row_key FROM coaches WHERE lastName IS NULL
UNION ALL
SELECT 'coaches' AS table_name, 'not_null:employeeStartDate' AS rule, CAST(coachID AS VARCHAR) AS row_key FROM coaches WHERE employeeStartDate IS NULL
UNION ALL
SELECT 'coaches', 'primary_key:coachID', CAST(coachID AS VARCHAR) FROM coaches WHERE coachID IS NULL OR coachID IN (SELECT coachID FROM coaches GROUP BY coachID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'divisions' AS table_name, 'not_null:divisionID' AS rule, CAST(divisionID AS VARCHAR) AS row_key FROM divisions WHERE divisionID IS NULL
UNION ALL
SELECT 'divisions' AS table_name, 'not_null:age' AS rule, CAST(divisionID AS VARCHAR) AS row_key FROM divisions WHERE age IS NULL
UNION ALL
SELECT 'divisions' AS table_name, 'not_null:gender' AS rule, CAST(divisionID AS VARCHAR) AS row_key FROM divisions WHERE gender IS NULL
UNION ALL
SELECT 'divisions' AS table_name, 'not_null:coachID' AS rule, CAST(divisionID AS VARCHAR) AS row_key FROM divisions WHERE coachID IS NULL
UNION ALL
SELECT 'divisions', 'allowed:gender', CAST(divisionID AS VARCHAR) FROM divisions WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F')
UNION ALL
SELECT 'divisions', 'range:age', CAST(divisionID AS VARCHAR) FROM divisions WHERE age IS NOT NULL AND (age < 5 OR age > 20)
UNION ALL
SELECT 'divisions', 'primary_key:divisionID', CAST(divisionID AS VARCHAR) FROM divisions WHERE divisionID IS NULL OR divisionID IN (SELECT divisionID FROM divisions GROUP BY divisionID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'event_types' AS table_name, 'not_null:eventTypeID' AS rule, CAST(eventTypeID AS VARCHAR) AS row_key FROM event_types WHERE eventTypeID IS NULL
UNION ALL
SELECT 'event_types' AS table_name, 'not_null:eventDescription' AS rule, CAST(eventTypeID AS VARCHAR) AS row_key FROM event_types WHERE eventDescription IS NULL
UNION ALL
SELECT 'event_types' AS table_name, 'not_null:strokeType' AS rule, CAST(eventTypeID AS VARCHAR) AS row_key FROM event_types WHERE strokeType IS NULL
UNION ALL
SELECT 'event_types' AS table_name, 'not_null:distancePerLeg' AS rule, CAST(eventTypeID AS VARCHAR) AS row_key FROM event_types WHERE distancePerLeg IS NULL
UNION ALL
SELECT 'event_types' AS table_name, 'not_null:numberOfLegs' AS rule, CAST(eventTypeID AS VARCHAR) AS row_key FROM event_types WHERE numberOfLegs IS NULL
UNION ALL
SELECT 'event_types' AS table_name, 'not_null:individualOrMedley' AS rule, CAST(eventTypeID AS VARCHAR) AS row_key FROM event_types WHERE individualOrMedley IS NULL
UNION ALL
SELECT 'event_types', 'allowed:strokeType', CAST(eventTypeID AS VARCHAR) FROM event_types WHERE strokeType IS NOT NULL AND strokeType NOT IN ('freestyle', 'breaststroke', 'butterfly', 'backstroke', 'medley')
UNION ALL
SELECT 'event_types', 'allowed:individualOrMedley', CAST(eventTypeID AS VARCHAR) FROM event_types WHERE individualOrMedley IS NOT NULL AND individualOrMedley NOT IN ('individual', 'medley')
UNION ALL
SELECT 'event_types', 'range:distancePerLeg', CAST(eventTypeID AS VARCHAR) FROM event_types WHERE distancePerLeg IS NOT NULL AND (distancePerLeg < 1)
UNION ALL
SELECT 'event_types', 'range:numberOfLegs', CAST(eventTypeID AS VARCHAR) FROM event_types WHERE numberOfLegs IS NOT NULL AND (numberOfLegs < 1)
UNION ALL
SELECT 'event_types', 'primary_key:eventTypeID', CAST(eventTypeID AS VARCHAR) FROM event_types WHERE eventTypeID IS NULL OR eventTypeID IN (SELECT eventTypeID FROM event_types GROUP BY eventTypeID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'lane_types' AS table_name, 'not_null:laneTypeID' AS rule, CAST(laneTypeID AS VARCHAR) AS row_key FROM lane_types WHERE laneTypeID IS NULL
UNION ALL
SELECT 'lane_types' AS table_name, 'not_null:laneNumber' AS rule, CAST(laneTypeID AS VARCHAR) AS row_key FROM lane_types WHERE laneNumber IS NULL
UNION ALL
SELECT 'lane_types', 'range:laneNumber', CAST(laneTypeID AS VARCHAR) FROM lane_types WHERE laneNumber IS NOT NULL AND (laneNumber < 1 OR laneNumber > 8)
UNION ALL
SELECT 'lane_types', 'primary_key:laneTypeID', CAST(laneTypeID AS VARCHAR) FROM lane_types WHERE laneTypeID IS NULL OR laneTypeID IN (SELECT laneTypeID FROM lane_types GROUP BY laneTypeID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'lane_types', 'unique:laneNumber', CAST(t.laneTypeID AS VARCHAR) FROM lane_types t WHERE t.laneNumber IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT laneNumber FROM lane_types GROUP BY laneNumber HAVING COUNT(*) > 1) d WHERE d.laneNumber = t.laneNumber)
UNION ALL
SELECT 'result_types' AS table_name, 'not_null:resultTypeID' AS rule, CAST(resultTypeID AS VARCHAR) AS row_key FROM result_types WHERE resultTypeID IS NULL
UNION ALL
SELECT 'result_types' AS table_name, 'not_null:positionResult' AS rule, CAST(resultTypeID AS VARCHAR) AS row_key FROM result_types WHERE positionResult IS NULL
UNION ALL
SELECT 'result_types' AS table_name, 'not_null:points' AS rule, CAST(resultTypeID AS VARCHAR) AS row_key FROM result_types WHERE points IS NULL
UNION ALL
SELECT 'result_types', 'range:points', CAST(resultTypeID AS VARCHAR) FROM result_types WHERE points IS NOT NULL AND (points < 0)
UNION ALL
SELECT 'result_types', 'primary_key:resultTypeID', CAST(resultTypeID AS VARCHAR) FROM result_types WHERE resultTypeID IS NULL OR resultTypeID IN (SELECT resultTypeID FROM result_types GROUP BY resultTypeID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'meets' AS table_name, 'not_null:racemeetInstanceID' AS rule, CAST(racemeetInstanceID AS VARCHAR) AS row_key FROM clean_meets WHERE racemeetInstanceID IS NULL
UNION ALL
SELECT 'meets' AS table_name, 'not_null:weekOfCompetition' AS rule, CAST(racemeetInstanceID AS VARCHAR) AS row_key FROM clean_meets WHERE weekOfCompetition IS NULL
UNION ALL
SELECT 'meets' AS table_name, 'not_null:racemeetDate' AS rule, CAST(racemeetInstanceID AS VARCHAR) AS row_key FROM clean_meets WHERE racemeetDate IS NULL
UNION ALL
SELECT 'meets' AS table_name, 'not_null:startTime' AS rule, CAST(racemeetInstanceID AS VARCHAR) AS row_key FROM clean_meets WHERE startTime IS NULL
UNION ALL
SELECT 'meets', 'range:weekOfCompetition', CAST(racemeetInstanceID AS VARCHAR) FROM clean_meets WHERE weekOfCompetition IS NOT NULL AND (weekOfCompetition < 1 OR weekOfCompetition > 52)
UNION ALL
SELECT 'meets', 'primary_key:racemeetInstanceID', CAST(racemeetInstanceID AS VARCHAR) FROM clean_meets WHERE racemeetInstanceID IS NULL OR racemeetInstanceID IN (SELECT racemeetInstanceID FROM clean_meets GROUP BY racemeetInstanceID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'meet_events' AS table_name, 'not_null:racemeetEventInstanceID' AS rule, CAST(racemeetEventInstanceID AS VARCHAR) AS row_key FROM clean_meet_events WHERE racemeetEventInstanceID IS NULL
UNION ALL
SELECT 'meet_events' AS table_name, 'not_null:startTime' AS rule, CAST(racemeetEventInstanceID AS VARCHAR) AS row_key FROM clean_meet_events WHERE startTime IS NULL
UNION ALL
SELECT 'meet_events' AS table_name, 'not_null:racemeetInstanceID' AS rule, CAST(racemeetEventInstanceID AS VARCHAR) AS row_key FROM clean_meet_events WHERE racemeetInstanceID IS NULL
UNION ALL
SELECT 'meet_events' AS table_name, 'not_null:eventTypeID' AS rule, CAST(racemeetEventInstanceID AS VARCHAR) AS row_key FROM clean_meet_events WHERE eventTypeID IS NULL
UNION ALL
SELECT 'meet_events', 'primary_key:racemeetEventInstanceID', CAST(racemeetEventInstanceID AS VARCHAR) FROM clean_meet_events WHERE racemeetEventInstanceID IS NULL OR racemeetEventInstanceID IN (SELECT racemeetEventInstanceID FROM clean_meet_events GROUP BY racemeetEventInstanceID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'swimmers' AS table_name, 'not_null:swimmerID' AS rule, CAST(swimmerID AS VARCHAR) AS row_key FROM clean_swimmers WHERE swimmerID IS NULL
UNION ALL
SELECT 'swimmers' AS table_name, 'not_null:firstName' AS rule, CAST(swimmerID AS VARCHAR) AS row_key FROM clean_swimmers WHERE firstName IS NULL
UNION ALL
SELECT 'swimmers' AS table_name, 'not_null:lastName' AS rule, CAST(swimmerID AS VARCHAR) AS row_key FROM clean_swimmers WHERE lastName IS NULL
UNION ALL
SELECT 'swimmers' AS table_name, 'not_null:dob' AS rule, CAST(swimmerID AS VARCHAR) AS row_key FROM clean_swimmers WHERE dob IS NULL
UNION ALL
SELECT 'swimmers' AS table_name, 'not_null:age' AS rule, CAST(swimmerID AS VARCHAR) AS row_key FROM clean_swimmers WHERE age IS NULL
UNION ALL
SELECT 'swimmers' AS table_name, 'not_null:gender' AS rule, CAST(swimmerID AS VARCHAR) AS row_key FROM clean_swimmers WHERE gender IS NULL
UNION ALL
SELECT 'swimmers' AS table_name, 'not_null:divisionID' AS rule, CAST(swimmerID AS VARCHAR) AS row_key FROM clean_swimmers WHERE divisionID IS NULL
UNION ALL
SELECT 'swimmers', 'allowed:gender', CAST(swimmerID AS VARCHAR) FROM clean_swimmers WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F')
UNION ALL
SELECT 'swimmers', 'range:age', CAST(swimmerID AS VARCHAR) FROM clean_swimmers WHERE age IS NOT NULL AND (age < 5 OR age > 20)
UNION ALL
SELECT 'swimmers', 'primary_key:swimmerID', CAST(swimmerID AS VARCHAR) FROM clean_swimmers WHERE swimmerID IS NULL OR swimmerID IN (SELECT swimmerID FROM clean_swimmers GROUP BY swimmerID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'nominations' AS table_name, 'not_null:nominationInstanceID' AS rule, CAST(nominationInstanceID AS VARCHAR) AS row_key FROM clean_nominations WHERE nominationInstanceID IS NULL
UNION ALL
SELECT 'nominations' AS table_name, 'not_null:dateNominated' AS rule, CAST(nominationInstanceID AS VARCHAR) AS row_key FROM clean_nominations WHERE dateNominated IS NULL
UNION ALL
SELECT 'nominations' AS table_name, 'not_null:racemeetEventInstanceID' AS rule, CAST(nominationInstanceID AS VARCHAR) AS row_key FROM clean_nominations WHERE racemeetEventInstanceID IS NULL
UNION ALL
SELECT 'nominations' AS table_name, 'not_null:swimmerID' AS rule, CAST(nominationInstanceID AS VARCHAR) AS row_key FROM clean_nominations WHERE swimmerID IS NULL
UNION ALL
SELECT 'nominations' AS table_name, 'not_null:row_no' AS rule, CAST(nominationInstanceID AS VARCHAR) AS row_key FROM clean_nominations WHERE row_no IS NULL
UNION ALL
SELECT 'nominations', 'primary_key:nominationInstanceID', CAST(nominationInstanceID AS VARCHAR) FROM clean_nominations WHERE nominationInstanceID IS NULL OR nominationInstanceID IN (SELECT nominationInstanceID FROM clean_nominations GROUP BY nominationInstanceID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'nominations', 'unique:swimmerID,racemeetEventInstanceID', CAST(t.nominationInstanceID AS VARCHAR) FROM clean_nominations t WHERE t.swimmerID IS NOT NULL AND t.racemeetEventInstanceID IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT swimmerID, racemeetEventInstanceID FROM clean_nominations GROUP BY swimmerID, racemeetEventInstanceID HAVING COUNT(*) > 1) d WHERE d.swimmerID = t.swimmerID AND d.racemeetEventInstanceID = t.racemeetEventInstanceID)
UNION ALL
SELECT 'races' AS table_name, 'not_null:raceInstanceID' AS rule, CAST(raceInstanceID AS VARCHAR) AS row_key FROM clean_races WHERE raceInstanceID IS NULL
UNION ALL
SELECT 'races' AS table_name, 'not_null:startTime' AS rule, CAST(raceInstanceID AS VARCHAR) AS row_key FROM clean_races WHERE startTime IS NULL
UNION ALL
SELECT 'races' AS table_name, 'not_null:poolLocation' AS rule, CAST(raceInstanceID AS VARCHAR) AS row_key FROM clean_races WHERE poolLocation IS NULL
UNION ALL
SELECT 'races' AS table_name, 'not_null:divisionID' AS rule, CAST(raceInstanceID AS VARCHAR) AS row_key FROM clean_races WHERE divisionID IS NULL
UNION ALL
SELECT 'races' AS table_name, 'not_null:racemeetEventInstanceID' AS rule, CAST(raceInstanceID AS VARCHAR) AS row_key FROM clean_races WHERE racemeetEventInstanceID IS NULL
UNION ALL
SELECT 'races', 'primary_key:raceInstanceID', CAST(raceInstanceID AS VARCHAR) FROM clean_races WHERE raceInstanceID IS NULL OR raceInstanceID IN (SELECT raceInstanceID FROM clean_races GROUP BY raceInstanceID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'race_lanes' AS table_name, 'not_null:raceLaneInstanceID' AS rule, CAST(raceLaneInstanceID AS VARCHAR) AS row_key FROM clean_race_lanes WHERE raceLaneInstanceID IS NULL
UNION ALL
SELECT 'race_lanes' AS table_name, 'not_null:raceInstanceID' AS rule, CAST(raceLaneInstanceID AS VARCHAR) AS row_key FROM clean_race_lanes WHERE raceInstanceID IS NULL
UNION ALL
SELECT 'race_lanes' AS table_name, 'not_null:laneTypeID' AS rule, CAST(raceLaneInstanceID AS VARCHAR) AS row_key FROM clean_race_lanes WHERE laneTypeID IS NULL
UNION ALL
SELECT 'race_lanes' AS table_name, 'not_null:row_no' AS rule, CAST(raceLaneInstanceID AS VARCHAR) AS row_key FROM clean_race_lanes WHERE row_no IS NULL
UNION ALL
SELECT 'race_lanes', 'primary_key:raceLaneInstanceID', CAST(raceLaneInstanceID AS VARCHAR) FROM clean_race_lanes WHERE raceLaneInstanceID IS NULL OR raceLaneInstanceID IN (SELECT raceLaneInstanceID FROM clean_race_lanes GROUP BY raceLaneInstanceID HAVING COUNT(*) > 1)
UNION ALL
SELECT 'race_lanes', 'unique:raceInstanceID,swimmerID', CAST(t.raceLaneInstanceID AS VARCHAR) FROM clean_race_lanes t WHERE t.raceInstanceID IS NOT NULL AND t.swimmerID IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT raceInstanceID, swimmerID FROM clean_race_lanes GROUP BY raceInstanceID, swimmerID HAVING COUNT(*) > 1) d WHERE d.raceInstanceID = t.raceInstanceID AND d.swimmerID = t.swimmerID)
UNION ALL
SELECT 'race_lanes', 'unique:raceInstanceID,laneTypeID', CAST(t.raceLaneInstanceID AS VARCHAR) FROM clean_race_lanes t WHERE t.raceInstanceID IS NOT NULL AND t.laneTypeID IS NOT NULL AND EXISTS (SELECT 1 FROM (SELECT raceInstanceID, laneTypeID FROM clean_race_lanes GROUP BY raceInstanceID, laneTypeID HAVING COUNT(*) > 1) d WHERE d.raceInstanceID = t.raceInstanceID AND d.laneTypeID = t.laneTypeID)
UNION ALL
SELECT 'divisions', 'foreign_key:coachID', CAST(c.divisionID AS VARCHAR) FROM divisions c WHERE c.coachID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM coaches p WHERE p.coachID = c.coachID)
UNION ALL
SELECT 'meet_events', 'foreign_key:racemeetInstanceID', CAST(c.racemeetEventInstanceID AS VARCHAR) FROM clean_meet_events c WHERE c.racemeetInstanceID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_meets p WHERE p.racemeetInstanceID = c.racemeetInstanceID)
UNION ALL
SELECT 'meet_events', 'foreign_key:eventTypeID', CAST(c.racemeetEventInstanceID AS VARCHAR) FROM clean_meet_events c WHERE c.eventTypeID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM event_types p WHERE p.eventTypeID = c.eventTypeID)
UNION ALL
SELECT 'swimmers', 'foreign_key:divisionID', CAST(c.swimmerID AS VARCHAR) FROM clean_swimmers c WHERE c.divisionID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM divisions p WHERE p.divisionID = c.divisionID)
UNION ALL
SELECT 'nominations', 'foreign_key:racemeetEventInstanceID', CAST(c.nominationInstanceID AS VARCHAR) FROM clean_nominations c WHERE c.racemeetEventInstanceID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_meet_events p WHERE p.racemeetEventInstanceID = c.racemeetEventInstanceID)
UNION ALL
SELECT 'nominations', 'foreign_key:swimmerID', CAST(c.nominationInstanceID AS VARCHAR) FROM clean_nominations c WHERE c.swimmerID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_swimmers p WHERE p.swimmerID = c.swimmerID)
UNION ALL
SELECT 'races', 'foreign_key:divisionID', CAST(c.raceInstanceID AS VARCHAR) FROM clean_races c WHERE c.divisionID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM divisions p WHERE p.divisionID = c.divisionID)
UNION ALL
SELECT 'races', 'foreign_key:racemeetEventInstanceID', CAST(c.raceInstanceID AS VARCHAR) FROM clean_races c WHERE c.racemeetEventInstanceID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_meet_events p WHERE p.racemeetEventInstanceID = c.racemeetEventInstanceID)
UNION ALL
SELECT 'race_lanes', 'foreign_key:raceInstanceID', CAST(c.raceLaneInstanceID AS VARCHAR) FROM clean_race_lanes c WHERE c.raceInstanceID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_races p WHERE p.raceInstanceID = c.raceInstanceID)
UNION ALL
SELECT 'race_lanes', 'foreign_key:laneTypeID', CAST(c.raceLaneInstanceID AS VARCHAR) FROM clean_race_lanes c WHERE c.laneTypeID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lane_types p WHERE p.laneTypeID = c.laneTypeID)
UNION ALL
SELECT 'race_lanes', 'foreign_key:swimmerID', CAST(c.raceLaneInstanceID AS VARCHAR) FROM clean_race_lanes c WHERE c.swimmerID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_swimmers p WHERE p.swimmerID = c.swimmerID)
UNION ALL
SELECT 'race_lanes', 'foreign_key:resultTypeID', CAST(c.raceLaneInstanceID AS VARCHAR) FROM clean_race_lanes c WHERE c.resultTypeID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM result_types p WHERE p.resultTypeID = c.resultTypeID)
