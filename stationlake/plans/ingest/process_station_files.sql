WITH {{landed_lines}}, {{registered}},
lines AS (
    SELECT *, coalesce(len(names), max(len(cells)) OVER (PARTITION BY file_id)) AS width
    FROM (SELECT *, {{cells}} AS cells FROM landed_lines)
    LEFT JOIN registered USING (station, file_type))
SELECT station, file_name, col_no, file_type, names[col_no] AS column_name, count(*) AS n_rows,
       count(cells[col_no]) AS n_filled, last(cells[col_no] ORDER BY line_no) AS last_cell
FROM (SELECT *, unnest(generate_series(1, width)) AS col_no FROM lines)
GROUP BY ALL
