SELECT acronym, date_trunc('hour', ts) AS hour_start, count(*) AS n_values, avg(value) AS glo_mean,
       min(value) AS glo_low, max(value) AS glo_high
FROM (SELECT DISTINCT acronym, ts, glo_avg AS value FROM solar_base)
WHERE {{usable}} IS NOT NULL GROUP BY ALL
