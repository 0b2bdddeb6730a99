listed AS (
    SELECT station, file_name, max(position) AS position,
           if(contains(file_name, '_'), split_part(split_part(file_name, '_', 2), '.', 1), NULL)
               AS listed_type
    FROM (SELECT station, unnest(file_names) AS file_name,
                 generate_subscripts(file_names, 1) AS position
          FROM station_manifest WHERE enabled IS NOT FALSE)
    WHERE file_name IS NOT NULL GROUP BY station, file_name)
