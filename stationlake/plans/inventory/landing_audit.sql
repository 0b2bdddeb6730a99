WITH {{station_files}},
outputs AS (FROM station_files WHERE area = 'interim' AND is_direct AND name LIKE '%.parquet')
SELECT station,
       station IN (SELECT station FROM station_files WHERE area = 'raw' AND is_direct
                   AND name LIKE '%.DAT' AND size_bytes > 100) AS has_raw,
       station IN (SELECT station FROM outputs
                   WHERE starts_with(name, 'processed_data') AND size_bytes > 1000) AS has_output,
       EXISTS (FROM outputs) AS any_output
FROM station_manifest
