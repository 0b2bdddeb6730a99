station_files AS (
    SELECT *, segments[1] AS area, segments[2] AS station, segments[-1] AS name,
           len(segments) = 3 AS is_direct
    FROM (SELECT *, string_split(file_path, '/') AS segments FROM file_listing)
    WHERE len(segments) >= 3)
