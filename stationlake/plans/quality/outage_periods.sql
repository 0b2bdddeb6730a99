WITH {{series_types}}, {{base_rows}}
SELECT file_type, acronym, last_before, first_after,
       ceil(distance / (cadence * 1e6))::BIGINT - 1 AS n_lost,
       row_number() OVER (PARTITION BY file_type, acronym ORDER BY distance DESC, last_before)
           AS length_rank
FROM (SELECT file_type, acronym, ts AS first_after,
             lag(ts) OVER (PARTITION BY file_type, acronym ORDER BY ts) AS last_before,
             epoch_us(ts) - epoch_us(last_before) AS distance
      FROM base_rows)
JOIN series_types USING (file_type)
WHERE distance > cadence * 1000000
