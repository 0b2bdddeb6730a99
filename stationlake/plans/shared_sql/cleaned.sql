-- Needs merged.
cleaned AS (SELECT DISTINCT * REPLACE (list_transform(m, lambda value: {{usable}}) AS m) FROM merged)
