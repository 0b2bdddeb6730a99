WITH {{series_types}}, {{parsed_lines}}, {{base_rows}},
slots AS (
    SELECT file_type, acronym, ts, rows_per_day, bool_or(in_base) AS in_base
    FROM (SELECT file_type, acronym, ts, true AS in_base FROM base_rows
          UNION ALL SELECT file_type, upper(station), ts, false FROM parsed_lines)
    JOIN series_types USING (file_type)
    WHERE epoch_us(ts) % (cadence * 1000000) = 0 GROUP BY ALL)
SELECT file_type, acronym, ts::DATE AS obs_date, count(*) FILTER (in_base) AS n_in_base,
       count(*) FILTER (NOT in_base) AS n_recoverable, rows_per_day - count(*) AS n_lost
FROM slots GROUP BY file_type, acronym, obs_date, rows_per_day HAVING n_recoverable > 0
