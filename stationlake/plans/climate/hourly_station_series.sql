WITH solar AS (
    SELECT acronym, date_trunc('hour', ts) AS hour_start, count(*) AS n,
           avg(glo_avg) AS glo_avg, avg(dif_avg) AS dif_avg, avg(dir_avg) AS dir_avg
    FROM (SELECT {{mean_readings}} FROM solar_base GROUP BY ALL) GROUP BY ALL),
weather AS (
    SELECT acronym, date_trunc('hour', ts) AS hour_start, count(*) AS n, avg(tp_sfc) AS tp_sfc,
           avg(humid_sfc) AS humid_sfc, avg(press) AS press, sum(rain) AS rain
    FROM (SELECT {{mean_readings}} FROM weather_base GROUP BY ALL) GROUP BY ALL),
wind AS (
    SELECT acronym, date_trunc('hour', ts) AS hour_start, count(*) AS n, avg(ws50_avg) AS ws50_avg
    FROM (SELECT {{mean_readings}} FROM wind_base GROUP BY ALL) GROUP BY ALL)
SELECT acronym, hour_start, coalesce(solar.n, 0) AS n_solar, coalesce(weather.n, 0) AS n_weather,
       coalesce(wind.n, 0) AS n_wind, glo_avg, dif_avg, dir_avg, tp_sfc, humid_sfc, press, rain,
       ws50_avg
FROM solar FULL JOIN weather USING (acronym, hour_start) FULL JOIN wind USING (acronym, hour_start)
