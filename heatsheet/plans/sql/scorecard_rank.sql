-- DuckDB reference for scorecard_rank; runs after the season view CTEs.
SELECT CAST(rank() OVER (ORDER BY points_per_swimmer DESC NULLS LAST) AS INTEGER) AS points_rank,
       coach_name, division_label, swimmer_count, total_points, points_per_swimmer, wins, dnf_dsq_rate_pct
FROM coach_scorecard
