-- DuckDB reference for period_leaders; runs after the season view CTEs.
WITH wp AS (
    SELECT divisionID, division_label, week, swimmerID, swimmer_name, CAST(SUM(points) AS BIGINT) AS weekly_points
    FROM race_results GROUP BY divisionID, division_label, week, swimmerID, swimmer_name
), best AS (SELECT divisionID, week, MAX(weekly_points) AS m FROM wp GROUP BY divisionID, week)
SELECT wp.division_label, wp.week, wp.swimmer_name, wp.weekly_points
FROM wp JOIN best ON wp.divisionID = best.divisionID AND wp.week = best.week
WHERE best.m IS NULL OR wp.weekly_points = best.m
