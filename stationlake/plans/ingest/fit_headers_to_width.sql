WITH {{registered}}, {{parsed_lines}}
SELECT file_id, width,
       CASE WHEN width = len(headers) THEN 'equal' WHEN width > len(headers) THEN 'extended'
            WHEN width = len(headers) - 10 THEN 'inner' ELSE 'prefix' END AS fit,
       CASE fit WHEN 'extended' THEN headers || list_transform(
                    generate_series(1, width - len(headers)), lambda n: 'extra_col_' || n)
                WHEN 'inner' THEN headers[9:-3] ELSE headers[:width] END AS column_names
FROM (SELECT file_id, station, file_type, max(len(cells)) AS width
      FROM parsed_lines WHERE ts IS NOT NULL GROUP BY ALL)
JOIN registered USING (station, file_type)
