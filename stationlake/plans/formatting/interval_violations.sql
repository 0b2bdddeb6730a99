WITH {{series_types}}, {{parsed_lines}}
SELECT file_id, line_no, station, file_type, previous_ts, ts,
       (epoch_us(ts) - epoch_us(previous_ts)) / 1e6 AS step_seconds,
       CASE WHEN step_seconds < 0 THEN 'reversal' WHEN step_seconds = 0 THEN 'repeat'
            WHEN step_seconds < cadence THEN 'short' ELSE 'gap' END AS kind
FROM (SELECT *, lag(ts) OVER (PARTITION BY file_id ORDER BY line_no) AS previous_ts FROM parsed_lines)
JOIN series_types USING (file_type)
WHERE step_seconds != cadence
