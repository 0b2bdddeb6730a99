WITH readings AS (
    SELECT DISTINCT acronym, variable, ts, {{usable}} AS reading
    FROM weather_base UNPIVOT (value FOR variable IN (tp_sfc, humid_sfc, press, ws10_avg))
    WHERE reading IS NOT NULL),
centred AS (
    SELECT *, median(reading) OVER (PARTITION BY acronym, variable, ts::DATE) AS day_median
    FROM readings)
SELECT *, median(abs(reading - day_median)) OVER (PARTITION BY acronym, variable, ts::DATE) AS day_mad
FROM centred
QUALIFY day_mad > 0 AND abs(reading - day_median) - 3 * day_mad > 0.000001
