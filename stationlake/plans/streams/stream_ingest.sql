WITH {{registered}}, {{parsed_lines}}
SELECT file_id, line_no, station, file_type, ts,
       list_transform(list_resize(cells, len(names))[2:], lambda cell: {{as_number}}) AS numbers
FROM parsed_lines JOIN registered USING (station, file_type) WHERE ts IS NOT NULL
