-- DuckDB reference for running_average; runs after the season view CTEs.
SELECT swimmer_name, week, time_seconds, running_avg_seconds, races_so_far
FROM (
    SELECT swimmerID, swimmer_name, week, time_seconds,
           CASE WHEN (n * 100) <> 0 THEN CAST(sign(s) * ((abs(s) * 200 + (n * 100)) // (2 * (n * 100))) AS DOUBLE) / 100 END AS running_avg_seconds, n AS races_so_far
    FROM (SELECT *, sum(CAST(round(time_seconds * 100) AS BIGINT)) OVER w AS s, count(*) OVER w AS n
          FROM weekly_trends WHERE strokeType = 'freestyle'
          WINDOW w AS (PARTITION BY swimmerID ORDER BY week, time_seconds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
)
ORDER BY swimmer_name, swimmerID, week, time_seconds, races_so_far
LIMIT 20
