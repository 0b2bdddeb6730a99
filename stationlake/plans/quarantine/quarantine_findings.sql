WITH {{kept_rows}},
measures AS (
    SELECT qid, 'row_count' AS finding, 0 AS line_no, NULL AS ts, count(kept_rows.ts) AS found
    FROM quarantine_ledger LEFT JOIN kept_rows USING (qid) WHERE status = 'quarantined' GROUP BY qid
    UNION ALL
    SELECT qid, 'last_time', line_no, ts, (epoch_us(ts) - epoch_us(ts::DATE)) / 1e6
    FROM kept_rows QUALIFY line_no = max(line_no) OVER (PARTITION BY qid)
    UNION ALL
    SELECT qid, 'step', line_no, ts,
           (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY qid ORDER BY line_no))) / 1e6
    FROM kept_rows)
SELECT qid, finding, line_no, file_path, ts,
       (CASE finding WHEN 'row_count' THEN rows_per_day WHEN 'step' THEN cadence
                     ELSE epoch(last_time) END)::DOUBLE AS expected,
       found
FROM measures JOIN quarantine_ledger USING (qid) JOIN series_types USING (file_type)
WHERE found != expected
