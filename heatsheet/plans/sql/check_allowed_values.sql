-- DuckDB reference for check_allowed_values; runs after the season view CTEs.
SELECT 'divisions' AS table_name, 'gender' AS column_name, gender AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM divisions WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F') GROUP BY gender
UNION ALL
SELECT 'event_types' AS table_name, 'strokeType' AS column_name, strokeType AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM event_types WHERE strokeType IS NOT NULL AND strokeType NOT IN ('freestyle', 'breaststroke', 'butterfly', 'backstroke', 'medley') GROUP BY strokeType
UNION ALL
SELECT 'event_types' AS table_name, 'individualOrMedley' AS column_name, individualOrMedley AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM event_types WHERE individualOrMedley IS NOT NULL AND individualOrMedley NOT IN ('individual', 'medley') GROUP BY individualOrMedley
UNION ALL
SELECT 'swimmers' AS table_name, 'gender' AS column_name, gender AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM clean_swimmers WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F') GROUP BY gender
