-- DuckDB reference for best_per_group; runs after the season view CTEs.
SELECT strokeType, division_label, swimmer_name, time_seconds AS fastest_time, week AS set_in_week
FROM (SELECT *, row_number() OVER (PARTITION BY strokeType, divisionID ORDER BY time_seconds, week, swimmerID) AS rn
      FROM weekly_trends)
WHERE rn = 1
