WITH {{repair_plan}}
SELECT qid, month_path, outcome, count(DISTINCT ts) FILTER (is_known) AS n_known_times,
       count(DISTINCT ts) FILTER (is_known IS NULL) AS n_new_times
FROM repair_plan JOIN kept_rows USING (qid)
LEFT JOIN (SELECT DISTINCT file_path AS month_path, ts, true AS is_known
           FROM csv_lines WHERE line_no >= 3) USING (month_path, ts)
GROUP BY ALL
