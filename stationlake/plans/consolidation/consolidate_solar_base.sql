WITH {{admitted_rows}}, {{base_rows}},
merged AS (
    SELECT acronym, ts, clock, m
    FROM (SELECT *, '' AS file_path FROM base_rows UNION ALL BY NAME FROM admitted_rows)
    WHERE file_type = 'SD' QUALIFY file_path = min(file_path) OVER (PARTITION BY acronym, ts)),
{{cleaned}}
SELECT acronym, ts, {{clock_columns}}, {{solar_columns}} FROM cleaned
