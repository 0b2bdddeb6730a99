WITH {{landed_lines}}, {{registered}}, {{found_headers}},
finds AS (
    SELECT station, file_type, arg_max(found, position) AS found
    FROM (SELECT *, listed_type AS file_type FROM listed)
    JOIN newest USING (station, file_name) JOIN found_headers USING (file_id)
    ANTI JOIN registered USING (station, file_type)
    GROUP BY ALL)
SELECT station, file_type, coalesce(found, headers) AS headers, found IS NOT NULL AS discovered
FROM header_registry FULL JOIN finds USING (station, file_type)
