WITH {{csv_lines}}
SELECT file_path, month_type AS file_type, count(day) AS n_rows, min(day) AS first_date,
       max(day) AS last_date, max(day) - min(day) AS span_days, count(DISTINCT day) AS n_dates
FROM (SELECT *, if(line_no >= 3, ts::DATE, NULL) AS day FROM csv_lines)
WHERE month_type IS NOT NULL GROUP BY file_path, month_type
