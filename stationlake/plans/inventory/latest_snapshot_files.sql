WITH {{station_files}}
SELECT station, string_split(name, '_')[-3] AS file_type, file_path, modified_at,
       count(*) OVER pair AS n_files
FROM station_files
WHERE area = 'interim' AND is_direct AND name LIKE '%.parquet' AND file_type != ''
WINDOW pair AS (PARTITION BY station, file_type)
QUALIFY row_number() OVER (pair ORDER BY modified_at DESC, file_path DESC) = 1
