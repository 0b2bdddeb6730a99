{{shown_rows}},
shown_irradiance AS (
    SELECT station, row_no, ts, n[1] AS glo_avg, n[2] AS dir_avg, n[3] AS dif_avg
    FROM (SELECT *, list_transform([glo_avg, dir_avg, dif_avg], lambda cell: {{as_number}}) AS n
          FROM shown_rows)
    WHERE file_type = 'SD' AND ts IS NOT NULL)
