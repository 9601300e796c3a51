-- DuckDB reference for weekly_points_running_total; runs after the season view CTEs.
SELECT swimmerID, swimmer_name, week, week_points,
       CAST(SUM(week_points) OVER (PARTITION BY swimmerID ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS points_to_date
FROM (SELECT swimmerID, swimmer_name, week, CAST(COALESCE(SUM(points), 0) AS BIGINT) AS week_points
      FROM race_results GROUP BY swimmerID, swimmer_name, week)
