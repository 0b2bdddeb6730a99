WITH {{parsed_lines}}
SELECT file_id, station, file_type, count(DISTINCT ts) AS n_times,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT ts) FILTER (recency = 1) AS n_unrepeated,
       n_times > 0 AND n_unrepeated = 0 AS superseded
FROM (SELECT *, rank() OVER (PARTITION BY station, file_type, ts
                             ORDER BY fetched_at DESC, file_id DESC) AS recency
      FROM parsed_lines)
GROUP BY file_id, station, file_type
