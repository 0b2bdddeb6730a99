SELECT solar.acronym, solar.ts, glo_avg, weather.ts AS weather_ts, tp_sfc, humid_sfc, press
FROM (SELECT {{mean_readings}} FROM solar_base GROUP BY ALL) AS solar
LEFT JOIN (SELECT {{mean_readings}} FROM weather_base GROUP BY ALL) AS weather
  ON weather.acronym = solar.acronym AND weather.ts <= solar.ts
 AND weather.ts > solar.ts - INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY solar.acronym, solar.ts ORDER BY weather.ts DESC) = 1
