WITH {{registered}}, {{parsed_lines}}, {{canonical_lines}}
SELECT acronym, ts, file_id, {{clock_columns}}, {{weather_columns}}
FROM canonical_lines ANTI JOIN weather_base USING (acronym, ts)
WHERE file_type = 'MD' AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY acronym, ts ORDER BY fetched_at, file_id, line_no) = 1
