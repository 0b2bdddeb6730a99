SELECT request, qid, station, file_type, status, treated_at, problem,
       if(length(file_path) <= 45, file_path, '...' || file_path[-45:]) AS display_path
FROM (SELECT 'one_station' AS request, * FROM quarantine_ledger WHERE station = 'AXOLU'
      UNION ALL SELECT 'weather', * FROM quarantine_ledger WHERE file_type = 'MD'
      UNION ALL SELECT 'treated_solar', * FROM quarantine_ledger
                WHERE file_type = 'SD' AND status != 'quarantined')
