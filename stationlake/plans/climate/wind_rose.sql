WITH winds(acronym, ts, height, speed, direction) AS (
    SELECT acronym, ts, 10, ws10_avg, wd10_avg FROM wind_base
    UNION SELECT acronym, ts, 25, ws25_avg, wd25_avg FROM wind_base
    UNION SELECT acronym, ts, 50, ws50_avg, wd50_avg FROM wind_base)
SELECT acronym, height,
       if(speed < 0.5, -1, floor((direction + 11.25) / 22.5)::INTEGER % 16) AS sector,
       least(floor(speed / 2)::INTEGER, 6) AS speed_class, count(*) AS n_values,
       count(*) / sum(count(*)) OVER (PARTITION BY acronym, height) AS frequency
FROM winds WHERE speed BETWEEN 0 AND 75 AND direction BETWEEN 0 AND 360
GROUP BY 1, 2, 3, 4
