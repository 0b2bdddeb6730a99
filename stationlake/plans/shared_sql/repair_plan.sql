{{kept_rows}},
blocks AS (
    SELECT qid, header, list(line_text ORDER BY line_no) AS block_text,
           format('formatted/{0}/{1}/{2:04d}/{0}_{2:04d}_{3:02d}_{4}_formatado.csv', upper(station),
                  type_name, year(month_start), month(month_start), file_type) AS month_path
    FROM kept_rows JOIN series_types USING (file_type) GROUP BY ALL),
months AS (
    SELECT file_path AS month_path, header AS month_header,
           list(line_text ORDER BY line_no) FILTER (line_no >= 3) AS month_text
    FROM csv_lines GROUP BY ALL),
repair_plan AS (
    SELECT qid, month_path,
           CASE WHEN month_header IS NULL THEN 'no_month'
                WHEN header != month_header THEN 'other_header'
                WHEN block_text = month_text THEN 'identical' ELSE 'mergeable' END AS outcome,
           outcome = 'mergeable' OR (outcome = 'no_month'
               AND header = first(header) OVER (PARTITION BY month_path ORDER BY qid)) AS merges
    FROM blocks LEFT JOIN months USING (month_path))
