WITH {{repair_plan}}
SELECT month_path, ts, line_text, qid
FROM (SELECT month_path, ts, line_text, qid, line_no
      FROM repair_plan JOIN kept_rows USING (qid) WHERE merges
      UNION ALL
      SELECT file_path, ts, line_text, NULL, line_no FROM csv_lines
      WHERE line_no >= 3 AND ts IS NOT NULL
        AND file_path IN (SELECT month_path FROM repair_plan WHERE merges))
QUALIFY row_number() OVER (PARTITION BY month_path, ts ORDER BY qid NULLS FIRST, line_no DESC) = 1
