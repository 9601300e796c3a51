-- DuckDB reference for stroke_week_trend; runs after the season view CTEs.
SELECT strokeType, divisionID, division_label, week, swims, avg_time_seconds,
       avg_time_seconds - lag(avg_time_seconds) OVER (PARTITION BY strokeType, divisionID ORDER BY week) AS change_seconds
FROM (SELECT strokeType, divisionID, division_label, week, CAST(COUNT(*) AS BIGINT) AS swims,
             CAST(SUM(CAST(round(time_seconds * 100) AS BIGINT)) AS DOUBLE) / CAST(COUNT(time_seconds) * 100 AS DOUBLE) AS avg_time_seconds
      FROM weekly_trends GROUP BY strokeType, divisionID, division_label, week)
