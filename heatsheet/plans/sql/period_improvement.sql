-- DuckDB reference for period_improvement; runs after the season view CTEs.
SELECT swimmer_name, division_label, week, time_this_week, prev_week_time, improvement_seconds
FROM (
    SELECT swimmerID, swimmer_name, division_label, week, time_seconds AS time_this_week, prev_week_time,
           CAST(CAST(round(prev_week_time * 100) AS BIGINT) - CAST(round(time_seconds * 100) AS BIGINT) AS DOUBLE) / 100 AS improvement_seconds
    FROM (SELECT *, lag(time_seconds) OVER (PARTITION BY swimmerID ORDER BY week, time_seconds) AS prev_week_time
          FROM weekly_trends WHERE strokeType = 'freestyle')
    WHERE prev_week_time IS NOT NULL
)
ORDER BY improvement_seconds DESC, swimmerID, week, time_this_week
LIMIT 15
