-- DuckDB reference for attribute_mismatch; runs after the season view CTEs.
SELECT CAST(COUNT(*) AS BIGINT) AS swimmer_division_mismatches
FROM clean_swimmers s JOIN divisions d ON s.divisionID = d.divisionID
WHERE s.age <> d.age OR s.gender <> d.gender
