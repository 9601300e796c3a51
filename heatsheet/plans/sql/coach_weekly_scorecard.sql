-- DuckDB reference for coach_weekly_scorecard; runs after the season view CTEs.
SELECT coach_name, divisionID, division_label, week,
       CAST(COUNT(DISTINCT swimmerID) AS BIGINT) AS swimmer_count,
       CAST(COUNT(raceLaneInstanceID) AS BIGINT) AS races_entered,
       CAST(SUM(completed_flag) AS BIGINT) AS races_completed,
       CAST(SUM(points) AS BIGINT) AS total_points,
       CASE WHEN (COUNT(DISTINCT swimmerID)) <> 0 THEN CAST(sign(SUM(points)) * ((abs(SUM(points)) * 200 + (COUNT(DISTINCT swimmerID))) // (2 * (COUNT(DISTINCT swimmerID)))) AS DOUBLE) / 100 END AS points_per_swimmer,
       CAST(SUM(CASE WHEN positionResult = '1st' THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(SUM(CASE WHEN positionResult IN ('DNF', 'DSQ') THEN 1 ELSE 0 END) AS BIGINT) AS dnf_dsq,
       CASE WHEN (COUNT(raceLaneInstanceID)) <> 0 THEN CAST(sign(SUM(CASE WHEN positionResult IN ('DNF', 'DSQ') THEN 1 ELSE 0 END)) * ((abs(SUM(CASE WHEN positionResult IN ('DNF', 'DSQ') THEN 1 ELSE 0 END)) * 20000 + (COUNT(raceLaneInstanceID))) // (2 * (COUNT(raceLaneInstanceID)))) AS DOUBLE) / 100 END AS dnf_dsq_rate_pct
FROM race_results GROUP BY coach_name, divisionID, division_label, week
