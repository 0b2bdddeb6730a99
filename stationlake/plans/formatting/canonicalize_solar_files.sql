WITH {{registered}}, {{parsed_lines}}, {{canonical_lines}}
SELECT file_id, line_no, acronym, ts, {{clock_columns}}, {{solar_columns}}
FROM canonical_lines WHERE file_type = 'SD'
QUALIFY count(ts) OVER (PARTITION BY file_id ORDER BY line_no) > 0
