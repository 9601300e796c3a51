-- DuckDB reference for nomination_lead_time; runs after the season view CTEs.
WITH nm AS (SELECT *, date_diff('day', d, racemeetDate) AS lead FROM (SELECT n.*, m.racemeetDate, m.weekOfCompetition AS week,
           CASE WHEN regexp_full_match(n.dateNominated, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(n.dateNominated AS DATE) END AS d
    FROM clean_nominations n
    JOIN clean_meet_events me ON n.racemeetEventInstanceID = me.racemeetEventInstanceID
    JOIN clean_meets m ON me.racemeetInstanceID = m.racemeetInstanceID))
SELECT racemeetEventInstanceID, CAST(COUNT(*) AS BIGINT) AS nominations,
       CAST(SUM(CASE WHEN d IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS undated,
       CAST(SUM(CASE WHEN lead <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS late,
       CAST(SUM(lead) AS DOUBLE) / CAST(COUNT(lead) AS DOUBLE) AS avg_lead_days
FROM nm GROUP BY racemeetEventInstanceID
