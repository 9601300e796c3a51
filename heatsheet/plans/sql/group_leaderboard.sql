-- DuckDB reference for group_leaderboard; runs after the season view CTEs.
SELECT division_label, CAST(dense_rank() OVER (PARTITION BY divisionID ORDER BY total_points DESC, wins DESC) AS INTEGER) AS division_rank,
       swimmer_name, coach_name, races_completed, total_points, wins
FROM season_points WHERE total_points > 0
