-- DuckDB reference for null_out_duplicates; runs after the season view CTEs.
SELECT * FROM clean_race_lanes
