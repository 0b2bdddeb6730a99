-- The select list of a snapshot row with its measurements as numbers.
station, file_type, snapshot_id, row_no, ts,
list_transform(
    [COLUMNS(* EXCLUDE (station, file_type, snapshot_id, row_no, ts, written_at, time_text,
                        record_no, logger_no, obs_year, obs_day, obs_min, is_stale))],
    lambda cell: {{as_number}})[1],
format('processed_data_{}_{}_{}.parquet', upper(station), file_type,
       strftime(written_at, '%Y%m%d_%H%M%S')) AS source_file,
format('interim/{}/{}', station, source_file) AS file_path
