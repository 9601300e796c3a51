-- DuckDB reference for pool_utilisation; runs after the season view CTEs.
WITH lanes AS (
    SELECT raceInstanceID, COUNT(*) AS slots, COUNT(swimmerID) AS used FROM clean_race_lanes GROUP BY raceInstanceID
), agg AS (
    SELECT regexp_replace(r.poolLocation, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS pool,
           CAST(COUNT(*) AS BIGINT) AS races, CAST(COALESCE(SUM(l.slots), 0) AS BIGINT) AS lane_slots,
           CAST(COALESCE(SUM(l.used), 0) AS BIGINT) AS lanes_used
    FROM clean_races r LEFT JOIN lanes l ON r.raceInstanceID = l.raceInstanceID
    GROUP BY pool
)
SELECT pool, races, lane_slots, lanes_used, CASE WHEN (lane_slots) <> 0 THEN CAST(sign(lanes_used) * ((abs(lanes_used) * 2000 + (lane_slots)) // (2 * (lane_slots))) AS DOUBLE) / 10 END AS utilisation_pct FROM agg
