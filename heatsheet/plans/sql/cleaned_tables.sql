-- Cleaned season tables, as DuckDB common table
-- expressions over the raw tables registered under their own names.
-- The two digit lists in the ID repair are filled with every Unicode decimal digit
-- and its ASCII value, in the same order.
clean_meets AS (
    SELECT racemeetInstanceID, weekOfCompetition, racemeetDate,
           CASE WHEN regexp_full_match(startTime, '([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? (AM|PM)')
                 AND CAST(regexp_extract(startTime, '^([0-9]{1,2}):', 1) AS INTEGER) BETWEEN 1 AND 12
                THEN lpad(CAST(CAST(regexp_extract(startTime, '^([0-9]{1,2}):', 1) AS INTEGER) % 12
                               + CASE WHEN regexp_extract(startTime, ' (AM|PM)$', 1) = 'PM' THEN 12 ELSE 0 END AS VARCHAR), 2, '0')
                     || ':' || regexp_extract(startTime, '^[0-9]{1,2}:([0-9]{2})', 1)
                     || ':' || coalesce(nullif(regexp_extract(startTime, '^[0-9]{1,2}:[0-9]{2}:([0-9]{2})', 1), ''), '00')
                ELSE startTime END AS startTime
    FROM meets
),
clean_meet_events AS (
    SELECT racemeetEventInstanceID,
           CASE WHEN regexp_full_match(startTime, '([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? (AM|PM)')
                 AND CAST(regexp_extract(startTime, '^([0-9]{1,2}):', 1) AS INTEGER) BETWEEN 1 AND 12
                THEN lpad(CAST(CAST(regexp_extract(startTime, '^([0-9]{1,2}):', 1) AS INTEGER) % 12
                               + CASE WHEN regexp_extract(startTime, ' (AM|PM)$', 1) = 'PM' THEN 12 ELSE 0 END AS VARCHAR), 2, '0')
                     || ':' || regexp_extract(startTime, '^[0-9]{1,2}:([0-9]{2})', 1)
                     || ':' || coalesce(nullif(regexp_extract(startTime, '^[0-9]{1,2}:[0-9]{2}:([0-9]{2})', 1), ''), '00')
                ELSE startTime END AS startTime,
           racemeetInstanceID, eventTypeID
    FROM meet_events
),
clean_races AS (
    SELECT raceInstanceID,
           CASE WHEN regexp_full_match(startTime, '([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))? (AM|PM)')
                 AND CAST(regexp_extract(startTime, '^([0-9]{1,2}):', 1) AS INTEGER) BETWEEN 1 AND 12
                THEN lpad(CAST(CAST(regexp_extract(startTime, '^([0-9]{1,2}):', 1) AS INTEGER) % 12
                               + CASE WHEN regexp_extract(startTime, ' (AM|PM)$', 1) = 'PM' THEN 12 ELSE 0 END AS VARCHAR), 2, '0')
                     || ':' || regexp_extract(startTime, '^[0-9]{1,2}:([0-9]{2})', 1)
                     || ':' || coalesce(nullif(regexp_extract(startTime, '^[0-9]{1,2}:[0-9]{2}:([0-9]{2})', 1), ''), '00')
                ELSE startTime END AS startTime,
           poolLocation, divisionID, racemeetEventInstanceID
    FROM races
),
clean_swimmers AS (
    SELECT DISTINCT swimmerID, firstName, lastName, dob, age, gender, divisionID FROM swimmers
),
trimmed_nominations AS (
    SELECT nominationInstanceID, dateNominated, racemeetEventInstanceID, row_no,
           regexp_replace(swimmerID, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS trimmed_id,
           swimmerID AS raw_swimmerID
    FROM nominations
),
repaired_nominations AS (
    SELECT nominationInstanceID,
           CASE WHEN regexp_full_match(dateNominated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN substr(dateNominated, 1, 10) ELSE dateNominated END AS dateNominated,
           racemeetEventInstanceID,
           CASE WHEN regexp_full_match(trimmed_id, 'swmr\p{Nd}+')
                THEN 'swmr' || CASE WHEN length(ltrim(translate(substr(trimmed_id, 5), '{nd_digits}', '{ascii_digits}'), '0')) < 2
                                    THEN lpad(ltrim(translate(substr(trimmed_id, 5), '{nd_digits}', '{ascii_digits}'), '0'), 2, '0')
                                    ELSE ltrim(translate(substr(trimmed_id, 5), '{nd_digits}', '{ascii_digits}'), '0') END
                ELSE trimmed_id END AS swimmerID,
           row_no,
           raw_swimmerID
    FROM trimmed_nominations
),
clean_nominations AS (
    SELECT nominationInstanceID, dateNominated, racemeetEventInstanceID, swimmerID, row_no
    FROM (SELECT *, row_number() OVER (PARTITION BY swimmerID, racemeetEventInstanceID ORDER BY row_no) AS rn
          FROM repaired_nominations)
    WHERE rn = 1
),
flagged_lanes AS (
    SELECT *, swimmerID IS NOT NULL AND raceInstanceID IS NOT NULL
              AND row_number() OVER (PARTITION BY raceInstanceID, swimmerID ORDER BY row_no) > 1 AS cleared
    FROM race_lanes
),
clean_race_lanes AS (
    SELECT raceLaneInstanceID, timeTakenToCompleteRace, raceInstanceID, laneTypeID,
           CASE WHEN cleared THEN NULL ELSE swimmerID END AS swimmerID,
           CASE WHEN cleared THEN NULL ELSE resultTypeID END AS resultTypeID,
           row_no
    FROM flagged_lanes
),
raced_pairs AS (
    SELECT DISTINCT rli.swimmerID, ri.racemeetEventInstanceID
    FROM clean_race_lanes rli
    JOIN clean_races ri ON rli.raceInstanceID = ri.raceInstanceID
    WHERE rli.swimmerID IS NOT NULL
)
