WITH moments AS (SELECT {{mean_readings}} FROM solar_base GROUP BY ALL), {{sunlit}}
SELECT acronym, ts::DATE AS obs_date, count(*) AS n_tested,
       count(*) FILTER (ratio < 0.949999) AS n_low, count(*) FILTER (ratio > 1.050001) AS n_high,
       avg(ratio) AS mean_ratio
FROM (SELECT *, glo_avg / (dif_avg + dir_avg * cos_z) AS ratio FROM sunlit
      WHERE z < 90 AND glo_avg IS NOT NULL AND dif_avg + dir_avg * cos_z > 50)
GROUP BY ALL
