WITH {{parsed_lines}},
times AS (
    SELECT station, ts, count(*) AS n,
           ts > lag(ts) OVER (PARTITION BY station ORDER BY ts) + INTERVAL 1 HOUR AS starts
    FROM parsed_lines WHERE ts IS NOT NULL GROUP BY station, ts)
SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, sum(n)::BIGINT AS n_lines
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY station ORDER BY ts) AS spell FROM times)
GROUP BY station, spell
