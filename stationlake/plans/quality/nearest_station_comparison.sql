-- Every pair is compared here, as the plain statement of what the grid search must find.
WITH {{sites}},
places AS (
    SELECT acronym, radians(latitude) AS lat, radians(longitude) AS lon
    FROM (SELECT DISTINCT acronym FROM weather_base) JOIN sites ON code = lower(acronym)
    WHERE is_located),
ties AS (
    SELECT a.acronym, b.acronym AS neighbour, 2 * 6371 * asin(least(1, sqrt(
               pow(sin((a.lat - b.lat) / 2), 2)
               + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS distance_km
    FROM places AS a JOIN places AS b ON a.acronym != b.acronym
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY a.acronym) + 0.000001),
nearest AS (FROM ties QUALIFY row_number() OVER (PARTITION BY acronym ORDER BY neighbour) = 1),
readings AS (SELECT {{mean_readings}} FROM weather_base GROUP BY ALL)
SELECT nearest.*, count(own.tp_sfc - other.tp_sfc) AS n_common,
       avg(own.tp_sfc - other.tp_sfc) AS mean_difference,
       sqrt(avg(pow(own.tp_sfc - other.tp_sfc, 2))) AS rms_difference
FROM nearest JOIN readings AS own USING (acronym)
LEFT JOIN readings AS other ON other.acronym = neighbour AND other.ts = own.ts
GROUP BY ALL
