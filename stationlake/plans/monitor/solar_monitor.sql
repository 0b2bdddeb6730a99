WITH {{shown_irradiance}}, moments AS (SELECT *, station AS acronym FROM shown_irradiance), {{sunlit}}
SELECT station, row_no, ts, {{local_ts}} AS local_ts, latitude, longitude, glo_avg, dir_avg, dif_avg,
       clearsky_ghi, clearsky_dni, clearsky_dhi
FROM sunlit
