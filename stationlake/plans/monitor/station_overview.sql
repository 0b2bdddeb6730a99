WITH {{shown_rows}}
SELECT station, file_type, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, is_stale,
       (epoch_us({{now}}) - epoch_us(last_ts)) / 3600e6 AS age_hours,
       coalesce(strftime(first_ts, '%m-%d %H:%M') || ' to ' || strftime(last_ts, '%m-%d %H:%M'),
                'N/A') AS range_label
FROM shown_rows GROUP BY station, file_type, is_stale
