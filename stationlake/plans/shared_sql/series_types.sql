series_types(file_type, type_name, cadence, rows_per_day, last_time) AS (
    VALUES ('SD', 'Solarimetricos', 60, 1440, TIME '23:59:00'),
           ('MD', 'Meteorologicos', 600, 144, TIME '23:50:00'),
           ('WD', 'Anemometricos', 600, 144, TIME '23:50:00'))
