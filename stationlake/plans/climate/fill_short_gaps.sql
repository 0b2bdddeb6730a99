WITH known AS (
    SELECT acronym, ts, tp_sfc, lead(ts) OVER series AS next_ts, lead(tp_sfc) OVER series AS next_tp
    FROM (SELECT {{mean_readings}} FROM weather_base GROUP BY ALL) WHERE tp_sfc IS NOT NULL
    WINDOW series AS (PARTITION BY acronym ORDER BY ts))
SELECT acronym, ts, tp_sfc, false AS is_filled FROM known WHERE epoch_us(ts) % 600000000 = 0
UNION ALL
SELECT acronym, slot, tp_sfc + (next_tp - tp_sfc) * (epoch_us(slot) - epoch_us(ts))
                               / (epoch_us(next_ts) - epoch_us(ts)), true
FROM (SELECT *, unnest(range(date_trunc('hour', ts), next_ts, INTERVAL 10 MINUTE)) AS slot
      FROM known WHERE next_ts <= ts + INTERVAL 60 MINUTE)
WHERE slot > ts
