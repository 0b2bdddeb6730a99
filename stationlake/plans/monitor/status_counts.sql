WITH {{shown_rows}}
SELECT status, count(station) AS n_stations
FROM (VALUES ('green'), ('yellow'), ('red')) AS statuses(status)
LEFT JOIN (SELECT station, {{freshness}}
           FROM (SELECT station, max(ts) AS latest_ts FROM latest_rows GROUP BY station))
    USING (status)
GROUP BY status
