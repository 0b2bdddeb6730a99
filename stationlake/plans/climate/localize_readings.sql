SELECT DISTINCT acronym, ts, {{local_ts}} AS local_ts, local_ts::DATE AS local_date,
       date_sub('minute', ts, local_ts) AS offset_minutes
FROM weather_base
