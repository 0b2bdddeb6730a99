WITH {{base_rows}}
SELECT file_type, acronym, date_trunc('month', ts)::DATE AS month_start, canonical AS variable,
       count({{usable}}) AS n_valid, count(*) FILTER (value = 3333) AS n_failed,
       count(*) FILTER (value = -5555) AS n_absent,
       count(*) FILTER (isfinite(value) IS NOT TRUE) AS n_empty, n_valid / count(*) AS valid_share
FROM (SELECT *, unnest(m) AS value, generate_subscripts(m, 1) + 5 AS col_no FROM base_rows)
JOIN column_aliases USING (file_type, col_no)
GROUP BY 1, 2, 3, 4
