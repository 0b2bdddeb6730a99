m[1] AS tp_sfc, m[2] AS humid_sfc, m[3] AS press, m[4] AS rain, m[5] AS ws10_avg,
m[6] AS ws10_std, m[7] AS wd10_avg, m[8] AS wd10_std
