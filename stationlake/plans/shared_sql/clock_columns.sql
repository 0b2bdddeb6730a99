clock[1] AS obs_year, clock[2] AS obs_day, clock[3] AS obs_min
