SELECT unnest(['csv', 'parquet']) AS file_format, *
FROM (SELECT 'MD' AS file_type, * FROM weather_base
      UNION ALL BY NAME
      SELECT 'WD' AS file_type, * FROM wind_base)
