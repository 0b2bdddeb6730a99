WITH {{repair_plan}}
SELECT qid, station, file_type, file_path, if(merges, 'treated', status) AS status,
       if(merges, {{now}}, treated_at) AS treated_at, merges IS TRUE AS closed_now
FROM quarantine_ledger LEFT JOIN repair_plan USING (qid)
