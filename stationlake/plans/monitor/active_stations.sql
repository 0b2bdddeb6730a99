WITH {{sites}}
SELECT code AS station, site_id, latitude, longitude, altitude,
       row_number() OVER (ORDER BY code) AS list_rank
FROM sites WHERE code IN (SELECT lower(station) FROM snapshot_rows)
