WITH {{shown_irradiance}}
SELECT station, row_no, ts, glo_avg - (dif_avg + dir_avg) AS residual,
       0.95::DOUBLE AS lower_line, 1.05::DOUBLE AS upper_line,
       (row_number() OVER (PARTITION BY station ORDER BY row_no) - 1)
           % greatest(1, count(*) OVER (PARTITION BY station) // 1000) = 0 AS plotted
FROM shown_irradiance WHERE residual IS NOT NULL
