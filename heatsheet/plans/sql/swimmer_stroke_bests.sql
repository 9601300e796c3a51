-- DuckDB reference for swimmer_stroke_bests; runs after the season view CTEs.
WITH g AS (
    SELECT swimmerID, strokeType, CAST(COUNT(*) AS BIGINT) AS swims, MIN(time_seconds) AS best_time,
           CAST(SUM(CAST(round(time_seconds * 100) AS BIGINT)) AS DOUBLE) / CAST(COUNT(time_seconds) * 100 AS DOUBLE) AS mean_time
    FROM weekly_trends GROUP BY swimmerID, strokeType
)
SELECT g.swimmerID, g.strokeType, g.swims, g.best_time,
       (SELECT MIN(w.week) FROM weekly_trends w
        WHERE w.swimmerID = g.swimmerID AND w.strokeType = g.strokeType AND w.time_seconds = g.best_time) AS best_week,
       g.mean_time
FROM g
