-- DuckDB reference for normalize_id; runs after the season view CTEs.
SELECT nominationInstanceID, raw_swimmerID AS swimmerID_raw, swimmerID FROM repaired_nominations
