-- DuckDB reference for meet_summary; runs after the season view CTEs.
WITH lanes AS (
    SELECT raceInstanceID, COUNT(*) AS slots, COUNT(swimmerID) AS used FROM clean_race_lanes GROUP BY raceInstanceID
), per_meet AS (
    SELECT me.racemeetInstanceID, COUNT(*) AS races, COALESCE(SUM(l.slots), 0) AS lane_slots, COALESCE(SUM(l.used), 0) AS lanes_used
    FROM clean_races r JOIN clean_meet_events me ON r.racemeetEventInstanceID = me.racemeetEventInstanceID
    LEFT JOIN lanes l ON r.raceInstanceID = l.raceInstanceID
    GROUP BY me.racemeetInstanceID
), rr AS (
    SELECT racemeetInstanceID, COUNT(*) AS entries,
           SUM(CASE WHEN completed_flag = 1 AND time_seconds IS NOT NULL THEN 1 ELSE 0 END) AS finishes,
           SUM(points) AS total_points
    FROM race_results GROUP BY racemeetInstanceID
)
SELECT m.racemeetInstanceID, m.weekOfCompetition AS week,
       CAST(COALESCE(p.races, 0) AS BIGINT) AS races, CAST(COALESCE(p.lane_slots, 0) AS BIGINT) AS lane_slots,
       CAST(COALESCE(p.lanes_used, 0) AS BIGINT) AS lanes_used, CAST(COALESCE(rr.entries, 0) AS BIGINT) AS entries,
       CAST(COALESCE(rr.finishes, 0) AS BIGINT) AS finishes, CAST(COALESCE(rr.total_points, 0) AS BIGINT) AS total_points
FROM clean_meets m LEFT JOIN per_meet p ON m.racemeetInstanceID = p.racemeetInstanceID
LEFT JOIN rr ON m.racemeetInstanceID = rr.racemeetInstanceID
