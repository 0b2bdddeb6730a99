-- Age and status from latest_ts.
(epoch_us({{now}}) - epoch_us(latest_ts)) / 3600e6 AS age_hours,
CASE WHEN age_hours < 1 THEN 'green' WHEN age_hours <= 72 THEN 'yellow' ELSE 'red' END AS status
