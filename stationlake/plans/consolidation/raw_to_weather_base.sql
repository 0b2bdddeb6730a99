WITH {{good_rows}}, {{base_rows}},
merged AS (
    SELECT *, false AS is_new FROM base_rows WHERE file_type = 'MD'
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM good_rows ANTI JOIN weather_base USING (acronym, ts)
    WHERE file_type = 'MD'),
{{cleaned}}
SELECT acronym, ts, {{clock_columns}}, {{weather_columns}}, is_new FROM cleaned
