-- DuckDB reference for unmatched_entities; runs after the season view CTEs.
SELECT CAST(COUNT(DISTINCT swimmerID) AS BIGINT) AS raced_without_nominating FROM clean_race_lanes
WHERE swimmerID IS NOT NULL AND swimmerID NOT IN (SELECT swimmerID FROM clean_nominations)
