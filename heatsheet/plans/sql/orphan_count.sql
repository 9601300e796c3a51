-- DuckDB reference for orphan_count; runs after the season view CTEs.
SELECT CAST((SELECT COUNT(*) FROM clean_swimmers s WHERE NOT EXISTS (SELECT 1 FROM divisions d WHERE d.divisionID = s.divisionID)) AS BIGINT) AS orphan_swimmers,
       CAST((SELECT COUNT(*) FROM clean_nominations n WHERE NOT EXISTS (SELECT 1 FROM clean_swimmers s WHERE s.swimmerID = n.swimmerID)) AS BIGINT) AS orphan_nominations
