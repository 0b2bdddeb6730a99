sites AS (
    SELECT lower(trim(station, {{space}})) AS code, site_id, latitude, longitude, altitude,
           isfinite(latitude + longitude)
           AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS is_located
    FROM station_sites QUALIFY row_number() OVER (PARTITION BY code ORDER BY site_id) = 1)
