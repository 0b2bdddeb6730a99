m[1] AS ws10_avg, m[2] AS ws10_std, m[3] AS ws10_min, m[4] AS ws10_max, m[5] AS wd10_avg,
m[6] AS wd10_std, m[7] AS ws25_avg, m[8] AS ws25_std, m[9] AS ws25_min, m[10] AS ws25_max,
m[11] AS wd25_avg, m[12] AS wd25_std, m[13] AS tp_25, m[14] AS ws50_avg, m[15] AS ws50_std,
m[16] AS ws50_min, m[17] AS ws50_max, m[18] AS wd50_avg, m[19] AS wd50_std, m[20] AS tp_50
