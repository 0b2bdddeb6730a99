{{csv_lines}},
admitted_rows AS (
    SELECT file_path, line_no, month_type AS file_type, acronym, ts,
           list_transform(list_transform(picked[3:5], lambda cell: {{as_number}}),
                          lambda value: {{as_integer}}) AS clock,
           list_transform(
               list_transform(picked[6:],
                              lambda c: regexp_replace(replace(c, ',', '.'), '[0-9]+-', '0', 'g')),
               lambda cell: {{as_number}}) AS m
    FROM (SELECT *, list_transform(wanted, lambda name: cells[list_position(names, name)]) AS picked
          FROM csv_lines
          JOIN (SELECT file_type AS month_type, list(canonical ORDER BY col_no) AS wanted
                FROM column_aliases GROUP BY ALL) USING (month_type))
    WHERE line_no >= 3 AND acronym IS NOT NULL AND ts IS NOT NULL)
