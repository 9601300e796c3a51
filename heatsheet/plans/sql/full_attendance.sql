-- DuckDB reference for full_attendance; runs after the season view CTEs.
SELECT division_label, CAST(COUNT(*) AS BIGINT) AS fully_committed_swimmers,
       string_agg(swimmer_name, ', ' ORDER BY swimmer_name COLLATE "binary") AS swimmer_names
FROM (SELECT swimmerID, swimmer_name, division_label FROM race_results
      GROUP BY swimmerID, swimmer_name, division_label HAVING COUNT(DISTINCT week) = 4)
GROUP BY division_label
