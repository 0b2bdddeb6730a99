WITH moments AS (SELECT {{mean_readings}} FROM solar_base GROUP BY ALL), {{sunlit}},
points AS (
    SELECT acronym, date_trunc('month', ts)::DATE AS month_start, glo_avg AS y,
           dif_avg + dir_avg * cos_z AS x
    FROM sunlit
    WHERE z < 90 AND glo_avg BETWEEN 0 AND 1500 AND dif_avg BETWEEN 0 AND 1500
      AND dir_avg BETWEEN 0 AND 1500),
fits AS (
    SELECT acronym, month_start, regr_slope(y, x) AS gain, regr_intercept(y, x) AS intercept
    FROM points GROUP BY ALL HAVING count(*) >= 30 AND max(x) - min(x) >= 1)
SELECT acronym, month_start, count(*) AS n_readings, gain, intercept,
       sqrt(avg(pow(y - gain * x - intercept, 2))) AS rmse
FROM points LEFT JOIN fits USING (acronym, month_start) GROUP BY ALL
