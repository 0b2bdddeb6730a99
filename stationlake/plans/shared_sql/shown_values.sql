{{shown_rows}},
shown_values AS (
    SELECT station, file_type, row_no, ts, variable, {{as_number}} AS reading
    FROM (SELECT * EXCLUDE (snapshot_id, written_at, time_text, record_no, logger_no, obs_year,
                            obs_day, obs_min, is_stale) FROM shown_rows)
    UNPIVOT INCLUDE NULLS (
        cell FOR variable IN (COLUMNS(* EXCLUDE (station, file_type, row_no, ts)))))
