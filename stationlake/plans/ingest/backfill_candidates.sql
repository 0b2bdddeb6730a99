WITH {{listed}}, {{station_files}}
SELECT station, file_name FROM listed
WHERE station NOT IN (SELECT station FROM station_files
                      WHERE area = 'raw' AND is_direct AND name LIKE '%.DAT' AND size_bytes > 100)
