WITH {{catalog}}
SELECT request, '/mnt/archive/' || file_path AS full_path, station, file_type, file_year,
       is_historical,
       if(length(full_path) <= 120, full_path, full_path[:120] || '...') AS display_path
FROM (SELECT 'one_station' AS request, * FROM catalog WHERE lower(station) = 'axolu'
      UNION ALL SELECT 'historical_solar', * FROM catalog WHERE is_historical AND file_type = 'SD'
      UNION ALL SELECT 'weather_2020', * FROM catalog WHERE file_type = 'MD' AND file_year = 2020)
