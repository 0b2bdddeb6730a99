WITH {{parsed_lines}}
SELECT station, latest_ts, {{freshness}}
FROM (SELECT station, max(ts) AS latest_ts FROM parsed_lines GROUP BY station)
FULL JOIN station_manifest USING (station)
