WITH {{series_types}}, {{parsed_lines}}
SELECT station, file_type, ts::DATE AS obs_date, count(*) AS n_lines,
       count(DISTINCT ts) FILTER (epoch_us(ts) % (cadence * 1000000) = 0) AS n_slots,
       n_slots = rows_per_day AS is_complete, max(ts) AS last_ts
FROM parsed_lines JOIN series_types USING (file_type) WHERE ts IS NOT NULL
GROUP BY station, file_type, obs_date, rows_per_day
