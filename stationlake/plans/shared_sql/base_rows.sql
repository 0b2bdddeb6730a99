base_rows AS (
    SELECT 'SD' AS file_type, acronym, ts, [obs_year, obs_day, obs_min] AS clock,
           list_value(*COLUMNS(* EXCLUDE (acronym, ts, obs_year, obs_day, obs_min))) AS m
    FROM solar_base
    UNION ALL
    SELECT 'MD', acronym, ts, [obs_year, obs_day, obs_min],
           list_value(*COLUMNS(* EXCLUDE (acronym, ts, obs_year, obs_day, obs_min)))
    FROM weather_base
    UNION ALL
    SELECT 'WD', acronym, ts, [obs_year, obs_day, obs_min],
           list_value(*COLUMNS(* EXCLUDE (acronym, ts, obs_year, obs_day, obs_min)))
    FROM wind_base)
