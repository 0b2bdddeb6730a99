WITH {{admitted_rows}},
merged AS (
    SELECT acronym, ts, clock, m FROM admitted_rows
    WHERE file_type = 'WD' QUALIFY file_path = min(file_path) OVER (PARTITION BY acronym, ts)),
{{cleaned}}
SELECT acronym, ts, {{clock_columns}}, {{wind_columns}} FROM cleaned
