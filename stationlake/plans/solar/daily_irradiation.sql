WITH moments AS (SELECT {{mean_readings}} FROM solar_base GROUP BY ALL), {{sunlit}}
SELECT acronym, {{local_ts}}::DATE AS local_date, count(*) AS n_minutes,
       sum(greatest(glo_avg, 0)) / 60 AS irradiation_wh, sum(clearsky_ghi) / 60 AS clearsky_wh,
       if(clearsky_wh >= 1, irradiation_wh / clearsky_wh, NULL) AS clearsky_index
FROM sunlit WHERE glo_avg IS NOT NULL GROUP BY 1, 2
