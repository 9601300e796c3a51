-- DuckDB reference for tied_finishes; runs after the season view CTEs.
WITH placed AS (SELECT rli.*, rt.positionResult, CAST(substr(rt.positionResult, 1, 1) AS INTEGER) AS place
    FROM clean_race_lanes rli JOIN result_types rt ON rli.resultTypeID = rt.resultTypeID
    WHERE rli.timeTakenToCompleteRace IS NOT NULL AND rt.positionResult IN ('1st', '2nd', '3rd', '4th', '5th', '6th', '7th', '8th') AND rli.swimmerID IS NOT NULL)
SELECT raceInstanceID, timeTakenToCompleteRace AS time_seconds, CAST(COUNT(*) AS BIGINT) AS swimmers,
       string_agg(DISTINCT positionResult, ',' ORDER BY positionResult) AS places
FROM placed GROUP BY raceInstanceID, timeTakenToCompleteRace HAVING COUNT(*) >= 2
