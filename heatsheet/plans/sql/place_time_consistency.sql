-- DuckDB reference for place_time_consistency; runs after the season view CTEs.
WITH placed AS (SELECT rli.*, rt.positionResult, CAST(substr(rt.positionResult, 1, 1) AS INTEGER) AS place
    FROM clean_race_lanes rli JOIN result_types rt ON rli.resultTypeID = rt.resultTypeID
    WHERE rli.timeTakenToCompleteRace IS NOT NULL AND rt.positionResult IN ('1st', '2nd', '3rd', '4th', '5th', '6th', '7th', '8th')),
counts AS (SELECT raceInstanceID, COUNT(*) AS ranked_rows FROM placed GROUP BY raceInstanceID),
inv AS (SELECT a.raceInstanceID, COUNT(*) AS inversions
        FROM placed a JOIN placed b ON a.raceInstanceID = b.raceInstanceID
        WHERE a.timeTakenToCompleteRace < b.timeTakenToCompleteRace AND a.place > b.place
        GROUP BY a.raceInstanceID)
SELECT c.raceInstanceID, CAST(c.ranked_rows AS BIGINT) AS ranked_rows, CAST(i.inversions AS BIGINT) AS inversions
FROM counts c JOIN inv i ON c.raceInstanceID = i.raceInstanceID
