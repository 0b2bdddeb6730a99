WITH {{failed_blocks}},
unlisted AS (
    FROM failed_blocks ANTI JOIN quarantine_ledger USING (file_path)
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY file_id, first_line_no) = 1)
SELECT *, false AS is_new FROM quarantine_ledger
UNION ALL
SELECT (SELECT greatest(max(qid), 0) FROM quarantine_ledger) + row_number() OVER (ORDER BY file_path),
       upper(station), file_type, type_name, NULL, 'quarantined', verdict, {{now}}, file_path, true
FROM unlisted
