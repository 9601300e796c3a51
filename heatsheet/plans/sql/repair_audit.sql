-- DuckDB reference for repair_audit; runs after the season view CTEs.
WITH parts AS (
    SELECT 'id_normalised' AS repair, (SELECT COUNT(*) FROM repaired_nominations WHERE raw_swimmerID IS DISTINCT FROM swimmerID) AS n
    UNION ALL SELECT 'date_normalised', (SELECT COUNT(*) FROM nominations n JOIN repaired_nominations r ON n.nominationInstanceID = r.nominationInstanceID AND n.row_no = r.row_no WHERE n.dateNominated IS DISTINCT FROM r.dateNominated)
    UNION ALL SELECT 'time_normalised', (SELECT COUNT(*) FROM meets a JOIN clean_meets b ON a.racemeetInstanceID = b.racemeetInstanceID WHERE a.startTime IS DISTINCT FROM b.startTime)
                                       + (SELECT COUNT(*) FROM meet_events a JOIN clean_meet_events b ON a.racemeetEventInstanceID = b.racemeetEventInstanceID WHERE a.startTime IS DISTINCT FROM b.startTime)
                                       + (SELECT COUNT(*) FROM races a JOIN clean_races b ON a.raceInstanceID = b.raceInstanceID WHERE a.startTime IS DISTINCT FROM b.startTime)
    UNION ALL SELECT 'lane_cleared', (SELECT COUNT(*) FROM flagged_lanes WHERE cleared)
    UNION ALL SELECT 'nomination_dropped', (SELECT COUNT(*) FROM nominations) - (SELECT COUNT(*) FROM clean_nominations)
    UNION ALL SELECT 'swimmer_copy_dropped', (SELECT COUNT(*) FROM swimmers) - (SELECT COUNT(*) FROM clean_swimmers)
)
SELECT repair, CAST(n AS BIGINT) AS rows_affected FROM parts
UNION ALL SELECT 'total', CAST(SUM(n) AS BIGINT) FROM parts
