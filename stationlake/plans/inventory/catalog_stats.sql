WITH {{catalog}},
counts(dimension, label, n_files, place) AS (
    SELECT 'total', 'all', count(*), 0 FROM catalog
    UNION ALL SELECT 'station', station, count(*), -count(*) FROM catalog GROUP BY station
    UNION ALL SELECT 'type', file_type, count(*), -count(*) FROM catalog GROUP BY file_type
    UNION ALL SELECT 'year', file_year::VARCHAR, count(*), if(file_year = 1900, -1, file_year)
              FROM catalog GROUP BY file_year
    UNION ALL SELECT 'age', 'historical', count(*) FILTER (is_historical), 0 FROM catalog
    UNION ALL SELECT 'age', 'current', count(*) FILTER (NOT is_historical), 1 FROM catalog)
SELECT dimension, label, n_files,
       row_number() OVER (PARTITION BY dimension ORDER BY place, label) AS report_rank
FROM counts
