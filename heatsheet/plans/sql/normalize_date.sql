-- DuckDB reference for normalize_date; runs after the season view CTEs.
SELECT nominationInstanceID, dateNominated AS dateNominated_raw, CASE WHEN regexp_full_match(dateNominated, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN substr(dateNominated, 1, 10) ELSE dateNominated END AS dateNominated FROM nominations
