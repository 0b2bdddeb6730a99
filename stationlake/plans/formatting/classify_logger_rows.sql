WITH {{day_blocks}},
members AS (
    SELECT file_id, line_no, bool_or(verdict = 'ok') AS passes
    FROM block_rows JOIN day_blocks USING (file_id, first_line_no) GROUP BY ALL)
SELECT file_id, line_no, ts,
       CASE WHEN count(ts) OVER (PARTITION BY file_id ORDER BY line_no) = 0 THEN 'preamble'
            WHEN passes THEN 'good' WHEN NOT passes THEN 'quarantined' ELSE 'unassigned' END AS fate
FROM parsed_lines JOIN series_types USING (file_type) LEFT JOIN members USING (file_id, line_no)
