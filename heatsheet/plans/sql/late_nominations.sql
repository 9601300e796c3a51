-- DuckDB reference for late_nominations; runs after the season view CTEs.
WITH nm AS (SELECT n.*, m.racemeetDate, m.weekOfCompetition AS week,
           CASE WHEN regexp_full_match(n.dateNominated, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(n.dateNominated AS DATE) END AS d
    FROM clean_nominations n
    JOIN clean_meet_events me ON n.racemeetEventInstanceID = me.racemeetEventInstanceID
    JOIN clean_meets m ON me.racemeetInstanceID = m.racemeetInstanceID)
SELECT nominationInstanceID, swimmerID, racemeetEventInstanceID, d AS dateNominated, racemeetDate,
       CAST(date_diff('day', racemeetDate, d) AS INTEGER) AS days_late
FROM nm WHERE d >= racemeetDate
