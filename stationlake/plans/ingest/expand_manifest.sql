WITH {{listed}}, {{registered}}
SELECT listed.station, file_name, listed_type AS file_type,
       'ftp/coleta/' || listed.station || '/data/' || file_name AS remote_path,
       'raw/' || listed.station || '/' || file_name AS raw_path,
       'interim/' || listed.station || '/processed_data_' || upper(listed.station) || '_'
           || listed_type || '_20240131_000000.parquet' AS snapshot_path,
       if(listed_type IS NULL, NULL, headers IS NULL) AS header_missing
FROM listed LEFT JOIN registered ON registered.station = listed.station AND file_type = listed_type
