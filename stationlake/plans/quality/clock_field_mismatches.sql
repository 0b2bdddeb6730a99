WITH {{base_rows}}
SELECT *, count(*) AS n_rows
FROM (SELECT file_type, acronym, ts, {{clock_columns}},
             obs_year IS DISTINCT FROM year(ts) AS bad_year,
             obs_day IS DISTINCT FROM dayofyear(ts) AS bad_day,
             obs_min IS DISTINCT FROM hour(ts) * 60 + minute(ts) AS bad_min
      FROM base_rows)
WHERE bad_year OR bad_day OR bad_min GROUP BY ALL
