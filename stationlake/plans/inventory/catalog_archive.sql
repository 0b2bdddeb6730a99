WITH {{catalog}}
SELECT file_path, row_number() OVER (ORDER BY file_path) AS catalog_id, station, is_historical,
       file_type, file_year
FROM catalog
