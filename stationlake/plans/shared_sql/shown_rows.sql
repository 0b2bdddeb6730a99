latest_rows AS (
    SELECT * EXCLUDE (cell), {{as_time}} AS ts
    FROM (SELECT *, time_text AS cell FROM snapshot_rows
          QUALIFY rank() OVER (
              PARTITION BY station, file_type ORDER BY written_at DESC, snapshot_id DESC) = 1)),
shown_rows AS (
    SELECT *, count(*) FILTER (ts >= {{now}} - INTERVAL 72 HOUR)
                  OVER (PARTITION BY snapshot_id) = 0 AS is_stale
    FROM latest_rows QUALIFY is_stale OR ts >= {{now}} - INTERVAL 72 HOUR)
