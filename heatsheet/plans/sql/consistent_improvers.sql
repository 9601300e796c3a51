-- DuckDB reference for consistent_improvers; runs after the season view CTEs.
WITH fr AS (
    SELECT swimmerID, week, time_seconds,
           lag(time_seconds) OVER (PARTITION BY swimmerID ORDER BY week, time_seconds) AS prev,
           row_number() OVER (PARTITION BY swimmerID ORDER BY week, time_seconds) AS rn,
           row_number() OVER (PARTITION BY swimmerID ORDER BY week DESC, time_seconds DESC) AS rn_desc
    FROM weekly_trends WHERE strokeType = 'freestyle'
)
SELECT swimmerID, CAST(COUNT(*) AS BIGINT) AS swims,
       MAX(CASE WHEN rn = 1 THEN time_seconds END) AS first_time,
       MAX(CASE WHEN rn_desc = 1 THEN time_seconds END) AS last_time
FROM fr GROUP BY swimmerID
HAVING COUNT(*) >= 3 AND SUM(CASE WHEN prev IS NOT NULL AND time_seconds >= prev THEN 1 ELSE 0 END) = 0
