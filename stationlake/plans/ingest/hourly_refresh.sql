WITH {{tails}}, {{registered}}
SELECT station, file_name, row_no, file_type, ts, names IS NOT NULL AS is_named,
       list_resize(cells, coalesce(len(names), len(cells))) AS cells
FROM tails LEFT JOIN registered USING (station, file_type)
