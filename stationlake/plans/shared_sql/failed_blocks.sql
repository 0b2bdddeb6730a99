{{registered}},
{{day_blocks}},
block_dates AS (
    SELECT file_id, first_line_no, string_agg(day::VARCHAR, '_' ORDER BY first_seen) AS dates
    FROM (SELECT file_id, first_line_no, ts::DATE AS day, min(line_no) AS first_seen
          FROM block_rows GROUP BY ALL)
    GROUP BY ALL),
failed_blocks AS (
    SELECT *, format('quarantine/{0}/{1}/{0}_{2}_{3}_problemas.csv',
                     upper(station), type_name, file_type, dates) AS file_path
    FROM day_blocks JOIN block_dates USING (file_id, first_line_no)
    SEMI JOIN registered USING (station, file_type)
    WHERE verdict != 'ok')
