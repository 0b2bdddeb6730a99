WITH {{registered}}, {{found_headers}},
files AS (
    SELECT *, list_transform(names, lambda name: coalesce(trim(name, {{space}}), '')) AS expected
    FROM (SELECT DISTINCT file_id, station, file_type FROM logger_lines)
    LEFT JOIN found_headers USING (file_id) LEFT JOIN registered USING (station, file_type))
SELECT file_id, station, file_type, found AS headers,
       CASE WHEN found IS NULL THEN 'no_header' WHEN expected IS NULL THEN 'unregistered'
            WHEN found = expected THEN 'same' ELSE 'changed' END AS verdict,
       CASE WHEN verdict = 'changed' THEN list_filter(
           generate_series(1, greatest(len(found), len(expected))),
           lambda place: found[place] IS DISTINCT FROM expected[place])[1] END AS first_difference
FROM files
