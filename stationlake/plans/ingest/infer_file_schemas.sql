WITH {{parsed_lines}},
widths AS (
    SELECT file_id, len(cells) AS width, count(*) AS n_accepted
    FROM parsed_lines WHERE ts IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY n_accepted DESC, width DESC) = 1),
sizes AS (
    SELECT file_id, count(*) AS n_rows
    FROM (FROM parsed_lines QUALIFY count(ts) OVER (PARTITION BY file_id ORDER BY line_no) > 0)
    GROUP BY file_id),
typed AS (
    SELECT *, {{as_time}} AS moment, {{as_number}} AS value
    FROM (SELECT file_id, n_accepted, unnest(cells) AS cell, generate_subscripts(cells, 1) AS col_no
          FROM parsed_lines JOIN widths USING (file_id) WHERE ts IS NOT NULL AND len(cells) = width))
SELECT file_id, col_no,
       CASE count(cell) WHEN 0 THEN 'empty' WHEN count(moment) THEN 'timestamp'
            WHEN count({{as_integer}}) THEN 'integer'
            WHEN count(*) FILTER (
                value IS NOT NULL OR upper(trim(cell, {{space}})) IN ('NAN', 'INF', '-INF'))
            THEN 'double' ELSE 'string' END AS inferred_type,
       count(cell) AS n_values, n_rows - n_accepted AS n_skipped
FROM typed JOIN sizes USING (file_id)
GROUP BY file_id, col_no, n_rows, n_accepted
