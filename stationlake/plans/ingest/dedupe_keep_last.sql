WITH {{parsed_lines}}
SELECT station, file_type, ts, file_id, line_no, line_text,
       count(*) OVER copies AS n_copies, count(DISTINCT line_text) OVER copies AS n_versions
FROM parsed_lines WHERE ts IS NOT NULL
WINDOW copies AS (PARTITION BY station, file_type, ts)
QUALIFY row_number() OVER (copies ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
