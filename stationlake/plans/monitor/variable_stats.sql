WITH {{shown_values}}
SELECT station, file_type, variable, count(*) AS n_values, avg(reading) AS mean_value,
       min(reading) AS min_value, max(reading) AS max_value, stddev_samp(reading) AS std_value
FROM shown_values WHERE reading IS NOT NULL GROUP BY ALL
