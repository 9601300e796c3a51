-- DuckDB reference for heat_fill_by_division; runs after the season view CTEs.
WITH lanes AS (
    SELECT raceInstanceID, COUNT(*) AS slots, COUNT(swimmerID) AS used FROM clean_race_lanes GROUP BY raceInstanceID
)
SELECT r.racemeetEventInstanceID, r.divisionID, CAST(COUNT(*) AS BIGINT) AS heats,
       CAST(SUM(COALESCE(l.used, 0)) AS BIGINT) AS entrants,
       CAST(SUM(COALESCE(l.slots, 0) - COALESCE(l.used, 0)) AS BIGINT) AS empty_lanes,
       CAST(SUM(CASE WHEN COALESCE(l.slots, 0) - COALESCE(l.used, 0) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS full_heats
FROM clean_races r LEFT JOIN lanes l ON r.raceInstanceID = l.raceInstanceID
GROUP BY r.racemeetEventInstanceID, r.divisionID
