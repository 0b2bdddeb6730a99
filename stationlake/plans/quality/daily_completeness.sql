WITH {{series_types}}, {{base_rows}},
calendar AS (
    SELECT file_type, acronym,
           unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS obs_date
    FROM (SELECT DISTINCT file_type, acronym, date_trunc('month', ts) AS month FROM base_rows))
SELECT file_type, acronym, obs_date, count(ts) AS n_rows,
       count(DISTINCT ts) FILTER (epoch_us(ts) % (cadence * 1000000) = 0) AS n_slots,
       count(DISTINCT ts) - n_slots AS n_off_grid, n_slots / rows_per_day AS completeness
FROM calendar JOIN series_types USING (file_type)
LEFT JOIN (SELECT *, ts::DATE AS obs_date FROM base_rows) USING (file_type, acronym, obs_date)
GROUP BY file_type, acronym, obs_date, rows_per_day
