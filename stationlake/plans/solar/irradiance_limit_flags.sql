WITH moments AS (
    SELECT DISTINCT acronym, ts, variable, {{usable}} AS reading
    FROM solar_base UNPIVOT (value FOR variable IN (glo_avg, dif_avg, dir_avg))),
{{sunlit}},
limits(variable, flag, low, factor, exponent, margin) AS (
    VALUES ('glo_avg', 'impossible', -4, 1.5, 1.2, 100), ('glo_avg', 'rare', -2, 1.2, 1.2, 50),
           ('dif_avg', 'impossible', -4, 0.95, 1.2, 50), ('dif_avg', 'rare', -2, 0.75, 1.2, 30),
           ('dir_avg', 'impossible', -4, 1, 0, 0), ('dir_avg', 'rare', -2, 0.95, 0.2, 10))
SELECT acronym, ts, variable, reading, min(flag) AS flag, z AS zenith
FROM sunlit JOIN limits USING (variable)
WHERE z IS NOT NULL
  AND (reading < low OR reading > factor * i * pow(greatest(cos_z, 0), exponent) + margin)
GROUP BY ALL
