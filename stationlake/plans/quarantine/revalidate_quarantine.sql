WITH {{kept_rows}},
checks AS (
    SELECT qid, month_start, count(*) AS n, last(ts ORDER BY line_no) AS last_ts,
           list(DISTINCT step) FILTER (step IS NOT NULL) AS steps
    FROM (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY qid ORDER BY line_no)) AS step
          FROM kept_rows)
    GROUP BY ALL),
sizes AS (SELECT file_path, count(*) - 1 AS n_data FROM formatted_lines GROUP BY file_path)
SELECT qid, month_start, coalesce(n, 0) AS n_kept, coalesce(n_data, 0) - n_kept AS n_dropped,
       CASE WHEN n_data IS NULL THEN 'no_file' WHEN cadence IS NULL THEN 'bad_type'
            WHEN n_kept = 0 THEN 'no_times' WHEN n_kept < rows_per_day THEN 'too_few'
            WHEN n_kept > rows_per_day THEN 'too_many'
            WHEN last_ts::TIME != last_time THEN 'wrong_last'
            WHEN steps != [cadence * 1000000] THEN 'bad_interval' ELSE 'ok' END AS verdict
FROM quarantine_ledger
LEFT JOIN checks USING (qid) LEFT JOIN sizes USING (file_path) LEFT JOIN series_types USING (file_type)
WHERE status = 'quarantined'
