WITH {{admitted_rows}}
SELECT file_path, line_no, acronym, ts, {{clock_columns}}, {{weather_columns}}
FROM admitted_rows WHERE file_type = 'MD'
