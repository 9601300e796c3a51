-- DuckDB reference for check_range; runs after the season view CTEs.
SELECT 'swimmers' AS table_name, 'age' AS column_name, CAST(age AS BIGINT) AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM clean_swimmers WHERE age IS NOT NULL AND (age < 5 OR age > 20) GROUP BY age
UNION ALL
SELECT 'divisions' AS table_name, 'age' AS column_name, CAST(age AS BIGINT) AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM divisions WHERE age IS NOT NULL AND (age < 5 OR age > 20) GROUP BY age
UNION ALL
SELECT 'meets' AS table_name, 'weekOfCompetition' AS column_name, CAST(weekOfCompetition AS BIGINT) AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM clean_meets WHERE weekOfCompetition IS NOT NULL AND (weekOfCompetition < 1 OR weekOfCompetition > 52) GROUP BY weekOfCompetition
UNION ALL
SELECT 'lane_types' AS table_name, 'laneNumber' AS column_name, CAST(laneNumber AS BIGINT) AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM lane_types WHERE laneNumber IS NOT NULL AND (laneNumber < 1 OR laneNumber > 8) GROUP BY laneNumber
UNION ALL
SELECT 'event_types' AS table_name, 'distancePerLeg' AS column_name, CAST(distancePerLeg AS BIGINT) AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM event_types WHERE distancePerLeg IS NOT NULL AND (distancePerLeg < 1) GROUP BY distancePerLeg
UNION ALL
SELECT 'event_types' AS table_name, 'numberOfLegs' AS column_name, CAST(numberOfLegs AS BIGINT) AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM event_types WHERE numberOfLegs IS NOT NULL AND (numberOfLegs < 1) GROUP BY numberOfLegs
UNION ALL
SELECT 'result_types' AS table_name, 'points' AS column_name, CAST(points AS BIGINT) AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM result_types WHERE points IS NOT NULL AND (points < 0) GROUP BY points
