SELECT station, file_type, count(*) FILTER (is_open) AS n_open,
       count(*) FILTER (NOT is_open) AS n_treated,
       count(DISTINCT file_path) FILTER (is_open AND is_there) AS n_open_files,
       min(detected_at) FILTER (is_open) AS oldest_open
FROM (SELECT *, status = 'quarantined' AS is_open,
             file_path IN (SELECT file_path FROM formatted_lines) AS is_there
      FROM quarantine_ledger)
GROUP BY ALL
