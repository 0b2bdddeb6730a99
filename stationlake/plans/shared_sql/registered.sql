registered AS (
    SELECT station, file_type, headers, if(headers[1] = 'TOA5', headers[9:], headers) AS names
    FROM header_registry WHERE len(headers) > 0)
