{{listed}},
newest AS (
    SELECT station, file_name, file_id
    FROM (SELECT DISTINCT station, file_name, file_id, fetched_at FROM logger_lines)
    SEMI JOIN listed USING (station, file_name)
    QUALIFY row_number() OVER (
        PARTITION BY station, file_name ORDER BY fetched_at DESC, file_id DESC) = 1),
landed_lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no DESC) AS from_end
    FROM logger_lines SEMI JOIN newest USING (file_id))
