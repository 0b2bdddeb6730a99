SELECT acronym, hour(ts) AS utc_hour, count(*) AS n_readings, avg(ws10_avg) AS ws10_mean,
       avg(ws25_avg) AS ws25_mean, avg(ws50_avg) AS ws50_mean,
       CASE WHEN ws10_mean > 0 AND ws50_mean > 0 THEN ln(ws50_mean / ws10_mean) / ln(5) END
           AS shear_exponent,
       0.6125 * avg(pow(ws50_avg, 3)) AS power_density
FROM (SELECT {{mean_readings}} FROM wind_base GROUP BY ALL)
WHERE ws10_avg BETWEEN 0 AND 75 AND ws25_avg BETWEEN 0 AND 75 AND ws50_avg BETWEEN 0 AND 75
GROUP BY 1, 2
