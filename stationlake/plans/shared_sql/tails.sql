{{landed_lines}},
tail_lines AS (
    SELECT station, file_name, file_type, from_end,
           row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS row_no,
           replace(line_text, chr(65533), '') AS line_text
    FROM landed_lines WHERE from_end <= 4320),
tails AS (
    SELECT *, {{as_time}} AS ts
    FROM (SELECT *, cells[1] AS cell FROM (SELECT *, {{cells}} AS cells FROM tail_lines)))
