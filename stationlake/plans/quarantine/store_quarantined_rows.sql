WITH {{failed_blocks}}, {{csv_lines}},
offered AS (
    SELECT file_path, file_id, line_no, ts,
           rank() OVER (PARTITION BY file_path ORDER BY file_id, first_line_no) AS block_turn,
           rank() OVER (PARTITION BY file_path, ts ORDER BY file_id, first_line_no) AS time_turn
    FROM failed_blocks JOIN block_rows USING (file_id, first_line_no))
SELECT file_path, file_id, line_no, ts FROM offered
WHERE (block_turn = 1 AND file_path NOT IN (SELECT file_path FROM formatted_lines))
   OR (ts IS NOT NULL AND time_turn = 1 AND NOT EXISTS (
           FROM csv_lines AS stored
           WHERE stored.file_path = offered.file_path AND stored.ts = offered.ts
             AND stored.line_no >= 2))
