WITH {{base_rows}}, merged AS (SELECT * EXCLUDE (clock) FROM base_rows), {{cleaned}},
differing AS (
    SELECT file_type, acronym, ts, canonical, count(*) AS n_versions
    FROM (SELECT *, unnest(m) AS value, generate_subscripts(m, 1) + 5 AS col_no FROM cleaned)
    JOIN column_aliases USING (file_type, col_no)
    GROUP BY ALL HAVING count(DISTINCT [value]) > 1)
SELECT file_type, acronym, ts, n_rows, n_versions,
       string_agg(canonical, ',' ORDER BY canonical) AS differing_columns
FROM differing
JOIN (SELECT file_type, acronym, ts, count(*) AS n_rows FROM base_rows GROUP BY ALL)
    USING (file_type, acronym, ts)
GROUP BY ALL
