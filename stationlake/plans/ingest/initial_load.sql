WITH {{tails}}, {{station_files}},
served AS (
    SELECT station FROM station_files
    WHERE area = 'raw' AND is_direct AND name LIKE '%.DAT' AND size_bytes > 100)
SELECT station, file_name,
       CASE WHEN station IN (FROM served) THEN 'skipped'
            WHEN count(row_no) > 0 THEN 'loaded' ELSE 'failed' END AS outcome,
       count(row_no) AS n_lines, min(ts) AS first_ts, max(ts) AS last_ts
FROM listed
LEFT JOIN (FROM tails ANTI JOIN served USING (station) WHERE from_end <= 1440)
    USING (station, file_name)
GROUP BY station, file_name
