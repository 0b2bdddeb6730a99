WITH {{station_files}}, raw_files AS (FROM station_files WHERE area = 'raw')
SELECT station,
       CASE WHEN station NOT IN (SELECT station FROM raw_files) THEN 'no_folder'
            WHEN station IN (SELECT station FROM raw_files WHERE is_direct AND name LIKE '%.DAT'
                             AND size_bytes > 100 AND modified_at > {{now}} - INTERVAL 10 MINUTE)
            THEN 'landed' ELSE 'existing' END AS arrival,
       EXISTS (FROM raw_files WHERE is_direct AND modified_at > {{now}} - INTERVAL 5 MINUTE)
           AS any_recent
FROM station_manifest
