WITH {{admitted_rows}}, {{base_rows}},
inserted AS (
    FROM (SELECT file_type, acronym, ts, '' AS source FROM base_rows
          UNION ALL SELECT file_type, acronym, ts, file_path FROM admitted_rows)
    QUALIFY source = min(source) OVER (PARTITION BY file_type, acronym, ts))
SELECT file_path, month_type AS file_type,
       (SELECT count(*) FROM csv_lines WHERE file_path = f.file_path AND line_no >= 3) AS n_rows,
       coalesce(n, 0) AS n_admitted, first_ts, last_ts, coalesce(n_met, 0) AS n_overlap,
       coalesce(n_won, 0) AS n_inserted, n_admitted - n_inserted AS n_ignored,
       (SELECT count(*) FROM inserted WHERE inserted.file_type = month_type) AS base_total
FROM csv_files AS f
LEFT JOIN (SELECT file_path, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
           FROM admitted_rows GROUP BY ALL) USING (file_path)
LEFT JOIN (SELECT source AS file_path, count(*) AS n_won FROM inserted GROUP BY ALL) USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS n_met
           FROM (SELECT DISTINCT file_path, file_type, acronym, ts FROM admitted_rows)
           JOIN inserted USING (file_type, acronym, ts)
           WHERE source < file_path GROUP BY ALL) USING (file_path)
WHERE month_type IS NOT NULL
