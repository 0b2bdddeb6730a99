-- Needs moments, with an acronym and a ts. Adds the site, the zenith z and the clear sky.
{{sites}},
ecliptic AS (
    SELECT moments.*, latitude, longitude, is_located,
           (epoch_us(ts) - epoch_us(TIMESTAMP '2000-01-01 12:00:00')) / 86400e6 AS n,
           radians(357.528 + 0.9856003 * n) AS g,
           radians(280.460 + 0.9856474 * n + 1.915 * sin(g) + 0.020 * sin(2 * g)) AS l,
           radians(23.439 - 0.0000004 * n) AS e,
           (epoch_us(ts) - epoch_us(ts::DATE::TIMESTAMP)) / 3600e6 AS u
    FROM moments LEFT JOIN sites ON code = lower(acronym)),
zeniths AS (
    SELECT *, asin(sin(e) * sin(l)) AS d, radians(360 * (dayofyear(ts) - 1) / 365) AS b,
           CASE WHEN is_located THEN degrees(acos(
               sin(d) * sin(radians(latitude)) + cos(d) * cos(radians(latitude)) * cos(
                   radians(15 * (6.697375 + 0.0657098242 * n + u) + longitude)
                   - atan2(cos(e) * sin(l), cos(l))))) END AS z
    FROM ecliptic),
air AS (
    SELECT *, cos(radians(z)) AS cos_z,
           1366.1 * (1.00011 + 0.034221 * cos(b) + 0.00128 * sin(b) + 0.000719 * cos(2 * b)
                     + 0.000077 * sin(2 * b)) AS i,
           CASE WHEN z < 90 THEN 1 / (cos_z + 0.50572 * pow(96.07995 - z, -1.6364)) END AS mass
    FROM zeniths),
sunlit AS (
    SELECT *, if(z >= 90, 0, 0.868 * i * cos_z * exp(-0.1161 * mass)) AS clearsky_ghi,
           if(z >= 90, 0, least(0.827 * i * exp(-0.18 * mass),
               clearsky_ghi * (1 - (0.1 - 0.2 * exp(-3)) / 0.982) / cos_z)) AS clearsky_dni,
           clearsky_ghi - clearsky_dni * cos_z AS clearsky_dhi
    FROM air)
