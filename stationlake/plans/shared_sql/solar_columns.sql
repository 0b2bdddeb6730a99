m[1] AS glo_avg, m[2] AS glo_std, m[3] AS glo_max, m[4] AS glo_min, m[5] AS dif_avg,
m[6] AS dif_std, m[7] AS dif_max, m[8] AS dif_min, m[9] AS par_avg, m[10] AS par_std,
m[11] AS par_max, m[12] AS par_min, m[13] AS lux_avg, m[14] AS lux_std, m[15] AS lux_max,
m[16] AS lux_min, m[17] AS dir_avg, m[18] AS dir_std, m[19] AS dir_max, m[20] AS dir_min,
m[21] AS lw_calc_avg, m[22] AS lw_calc_std, m[23] AS lw_calc_max, m[24] AS lw_calc_min,
m[25] AS lw_raw_avg, m[26] AS lw_raw_std, m[27] AS lw_raw_max, m[28] AS lw_raw_min,
m[29] AS tp_glo, m[30] AS tp_dir, m[31] AS tp_dif, m[32] AS tp_lw_dome, m[33] AS tp_lw_case
