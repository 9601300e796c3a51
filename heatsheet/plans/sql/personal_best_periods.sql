-- DuckDB reference for personal_best_periods; runs after the season view CTEs.
SELECT week AS pb_week, CAST(COUNT(*) AS BIGINT) AS swimmers_with_pb_this_week
FROM (SELECT *, row_number() OVER (PARTITION BY swimmerID ORDER BY time_seconds, week) AS rn
      FROM weekly_trends WHERE strokeType = 'freestyle')
WHERE rn = 1 GROUP BY week
