catalog AS (
    SELECT file_path,
           coalesce(segments[list_position(segments, 'coleta') + 1], 'desconhecido') AS station,
           regexp_matches(lower(file_path), 'historico|coleta_manual') AS is_historical,
           CASE WHEN regexp_matches(upper(name), '_(AMB|MD)\.DAT') THEN 'MD'
                WHEN regexp_matches(upper(name), '_(RAD_01|SD)\.DAT') THEN 'SD'
                WHEN regexp_matches(upper(name), '_TD\.DAT') THEN 'TD'
                WHEN regexp_matches(upper(name), '_(ANE|WD|10|25|50)\.DAT') THEN 'WD'
                ELSE 'INDEFINIDO' END AS file_type,
           coalesce(if(folder_year BETWEEN 1900 AND 2024, folder_year, NULL),
                    try_cast(regexp_extract(name, '_(\d{4})_', 1) AS INTEGER),
                    short_year + if(short_year <= 24, 2000, 1900), 1900) AS file_year
    FROM (SELECT *, segments[-1] AS name,
                 list_filter(segments, lambda s: regexp_full_match(s, '\d{4}'))[1]::INTEGER
                     AS folder_year,
                 try_cast(regexp_extract(segments[-1], '(\d\d)\d\d', 1) AS INTEGER) AS short_year
          FROM (SELECT file_path, string_split(file_path, '/') AS segments FROM file_listing))
    WHERE file_path LIKE 'ftp/%' AND lower(file_path) LIKE '%.dat')
