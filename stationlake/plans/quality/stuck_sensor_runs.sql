WITH least_values AS (
    SELECT acronym, variable, ts, min({{usable}}) AS stuck_value
    FROM weather_base UNPIVOT (value FOR variable IN (tp_sfc, humid_sfc, press))
    GROUP BY ALL HAVING stuck_value IS NOT NULL),
marked AS (
    SELECT *, (stuck_value = lag(stuck_value) OVER series
               AND ts = lag(ts) OVER series + INTERVAL 10 MINUTE) IS NOT TRUE AS starts
    FROM least_values WINDOW series AS (PARTITION BY acronym, variable ORDER BY ts))
SELECT acronym, variable, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_values, stuck_value
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY acronym, variable ORDER BY ts) AS run
      FROM marked)
GROUP BY acronym, variable, run, stuck_value HAVING n_values >= 12
