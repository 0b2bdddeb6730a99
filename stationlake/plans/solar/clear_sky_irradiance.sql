WITH moments AS (SELECT DISTINCT acronym, ts FROM solar_base), {{sunlit}}
SELECT acronym, ts, clearsky_ghi, clearsky_dni, clearsky_dhi FROM sunlit
