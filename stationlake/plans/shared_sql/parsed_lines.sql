parsed_lines AS (
    SELECT * EXCLUDE (cell), {{as_time}} AS ts
    FROM (SELECT *, cells[1] AS cell FROM (SELECT *, {{cells}} AS cells FROM logger_lines)))
