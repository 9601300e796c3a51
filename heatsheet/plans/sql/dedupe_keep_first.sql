-- DuckDB reference for dedupe_keep_first; runs after the season view CTEs.
SELECT * FROM clean_nominations
