split_lines AS (SELECT *, {{cells}} AS cells FROM formatted_lines),
csv_files AS (
    SELECT file_path, line_text AS header, list_transform(cells, lambda c: lower(c)) AS names,
           nullif(regexp_extract(file_path, '^formatted/.*_(SD|MD|WD)_formatado\.csv$', 1), '')
               AS month_type
    FROM split_lines WHERE line_no = 1),
csv_lines AS (
    SELECT * EXCLUDE (cell), {{as_time}} AS ts
    FROM (SELECT *, cells[list_position(names, 'timestamp')] AS cell,
                 cells[list_position(names, 'acronym')] AS acronym
          FROM split_lines JOIN csv_files USING (file_path)))
