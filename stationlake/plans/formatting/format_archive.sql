WITH {{good_rows}}
SELECT acronym, file_type, ts, {{clock_columns}}, m AS measurements FROM good_rows
