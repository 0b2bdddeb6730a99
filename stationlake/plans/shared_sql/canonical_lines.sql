-- Needs registered and parsed_lines.
placed AS (
    SELECT station, file_type, list(position ORDER BY col_no) AS positions
    FROM (SELECT station, file_type, col_no, min(position) FILTER (list_contains(
                     list_transform(aliases, lambda alias: lower(trim(alias, {{space}}))),
                     lower(trim(name, {{space}})))) AS position
          FROM (SELECT station, file_type, unnest(names || [NULL]) AS name,
                       generate_subscripts(names || [NULL], 1) AS position FROM registered)
          JOIN column_aliases USING (file_type)
          WHERE col_no >= 3 GROUP BY ALL)
    GROUP BY ALL),
canonical_lines AS (
    SELECT *, upper(station) AS acronym, numbers[4:] AS m,
           list_transform(numbers[:3], lambda value: {{as_integer}}) AS clock
    FROM (SELECT *, list_transform(
                     list_transform(positions, lambda position: cells[position]),
                     lambda cell: {{as_number}}) AS numbers
          FROM parsed_lines JOIN placed USING (station, file_type)))
