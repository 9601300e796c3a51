-- DuckDB reference for reconciliation_summary; runs after the season view CTEs.
SELECT a AS nominated_and_raced, b AS nominated_no_show, c AS raced_without_nominating,
       CASE WHEN (a + b) <> 0 THEN CAST(sign(b) * ((abs(b) * 20000 + (a + b)) // (2 * (a + b))) AS DOUBLE) / 100 END AS nomination_no_show_rate_pct
FROM (SELECT CAST(SUM(CASE WHEN status = 'Nominated and raced' THEN 1 ELSE 0 END) AS BIGINT) AS a,
             CAST(SUM(CASE WHEN status = 'Nominated but did not race' THEN 1 ELSE 0 END) AS BIGINT) AS b,
             CAST(SUM(CASE WHEN status = 'Raced but did not nominate' THEN 1 ELSE 0 END) AS BIGINT) AS c
      FROM nomination_audit)
