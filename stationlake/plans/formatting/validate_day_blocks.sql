WITH {{day_blocks}}
SELECT file_id, first_line_no, station, file_type, block_date, rows_per_day AS expected_rows,
       n_rows, n_untimed, last_ts, n_bad_steps, verdict
FROM day_blocks
