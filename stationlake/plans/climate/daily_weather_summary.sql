WITH days AS (
    SELECT acronym, {{local_ts}}::DATE AS local_date, count(*) AS n_readings, min(tp_sfc) AS tp_min,
           avg(tp_sfc) AS tp_mean, max(tp_sfc) AS tp_max, sum(rain) AS rain_total,
           avg(ws10_avg) AS ws_mean
    FROM (SELECT {{mean_readings}} FROM weather_base GROUP BY ALL) GROUP BY ALL),
resultants AS (
    SELECT acronym, {{local_ts}}::DATE AS local_date, sum(wind[1] * sin(radians(wind[2]))) AS east,
           sum(wind[1] * cos(radians(wind[2]))) AS north, degrees(atan2(east, north)) AS bearing
    FROM (SELECT DISTINCT acronym, ts,
                 list_transform([ws10_avg, wd10_avg], lambda value: {{usable}}) AS wind
          FROM weather_base)
    GROUP BY 1, 2)
SELECT days.*, CASE WHEN sqrt(east * east + north * north) < 0.000001 THEN NULL
                    WHEN abs(bearing) <= 0.000001 THEN 0 ELSE (bearing + 360) % 360 END AS wd_mean
FROM days JOIN resultants USING (acronym, local_date)
