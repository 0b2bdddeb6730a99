WITH {{shown_rows}}
SELECT station, latest_ts, {{freshness}},
       '(' || CASE WHEN age IS NULL THEN 'no data'
                   WHEN age_hours < 1 THEN (age // 60000000) || 'min'
                   WHEN age_hours <= 24 THEN printf('%.1fh', (age + 180000000) // 360000000 / 10)
                   ELSE printf('%.1fd', (age + 4320000000) // 8640000000 / 10) END || ')' AS age_label
FROM (SELECT station, max(ts) AS latest_ts, epoch_us({{now}}) - epoch_us(max(ts)) AS age
      FROM latest_rows GROUP BY station)
