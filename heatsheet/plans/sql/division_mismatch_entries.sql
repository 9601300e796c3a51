-- DuckDB reference for division_mismatch_entries; runs after the season view CTEs.
SELECT rr.raceLaneInstanceID, rr.swimmerID, cd.divisionID AS own_divisionID, rr.divisionID AS race_divisionID,
       rr.week, rr.strokeType
FROM race_results rr JOIN competitor_dim cd ON rr.swimmerID = cd.swimmerID
WHERE rr.divisionID <> cd.divisionID
