WITH {{good_rows}}
SELECT *, file_path NOT IN (SELECT file_path FROM formatted_lines) AS written
FROM (SELECT format('formatted/{0}/{1}/{2:04d}/{0}_{2:04d}_{3:02d}_{4}_formatado.csv',
                    acronym, type_name, year(ts), month(ts), file_type) AS file_path,
             acronym, file_type, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
      FROM good_rows JOIN series_types USING (file_type) GROUP BY ALL)
