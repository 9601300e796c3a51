-- DuckDB reference for nomination_orphans; runs after the season view CTEs.
SELECT nominationInstanceID, swimmerID, racemeetEventInstanceID, 'swimmer' AS reason
FROM clean_nominations n WHERE NOT EXISTS (SELECT 1 FROM clean_swimmers s WHERE s.swimmerID = n.swimmerID)
UNION ALL
SELECT nominationInstanceID, swimmerID, racemeetEventInstanceID, 'meet_event' AS reason
FROM clean_nominations n WHERE NOT EXISTS (SELECT 1 FROM clean_meet_events e WHERE e.racemeetEventInstanceID = n.racemeetEventInstanceID)
