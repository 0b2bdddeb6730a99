{{series_types}},
{{csv_lines}},
block_months AS (
    SELECT file_path, date_trunc('month', ts)::DATE AS month_start
    FROM csv_lines WHERE line_no >= 2 AND ts IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY count(*) DESC, month_start) = 1),
kept_rows AS (
    SELECT qid, station, file_type, header, month_start, line_no, ts, line_text
    FROM quarantine_ledger JOIN block_months USING (file_path) JOIN csv_lines USING (file_path)
    WHERE status = 'quarantined' AND line_no >= 2 AND date_trunc('month', ts) = month_start)
