-- DuckDB reference for entity_history; runs after the season view CTEs.
WITH fr AS (SELECT * FROM weekly_trends WHERE strokeType = 'freestyle'),
pick AS (SELECT MIN(swimmerID) AS swimmerID FROM (SELECT swimmerID FROM fr GROUP BY swimmerID HAVING COUNT(DISTINCT week) = 4))
SELECT swimmer_name, week, time_seconds, CASE WHEN (n * 100) <> 0 THEN CAST(sign(s) * ((abs(s) * 200 + (n * 100)) // (2 * (n * 100))) AS DOUBLE) / 100 END AS running_avg_seconds, CAST(c AS BIGINT) AS races_so_far
FROM (SELECT fr.*,
             sum(CAST(round(time_seconds * 100) AS BIGINT)) OVER (ORDER BY week, time_seconds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
             count(*) OVER (ORDER BY week, time_seconds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n,
             count(*) OVER (ORDER BY week RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
      FROM fr JOIN pick ON fr.swimmerID = pick.swimmerID)
