WITH moments AS (SELECT DISTINCT acronym, ts FROM solar_base), {{sunlit}}
SELECT acronym, ts, latitude, longitude, z AS zenith FROM sunlit
