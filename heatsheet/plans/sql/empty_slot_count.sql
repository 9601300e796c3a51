-- DuckDB reference for empty_slot_count; runs after the season view CTEs.
SELECT CAST(COUNT(*) AS BIGINT) AS empty_lanes FROM clean_race_lanes WHERE swimmerID IS NULL
