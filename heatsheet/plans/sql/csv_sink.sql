-- DuckDB reference for csv_sink; runs after the season view CTEs.
SELECT raceLaneInstanceID, CAST(timeTakenToCompleteRace AS VARCHAR) AS timeTakenToCompleteRace, raceInstanceID, laneTypeID,
       swimmerID, resultTypeID, CAST(row_no AS VARCHAR) AS row_no FROM clean_race_lanes
