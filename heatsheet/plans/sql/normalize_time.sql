-- DuckDB reference for normalize_time; runs after the season view CTEs.
SELECT r.raceInstanceID, r.startTime AS startTime_raw, c.startTime FROM races r JOIN clean_races c ON r.raceInstanceID = c.raceInstanceID
