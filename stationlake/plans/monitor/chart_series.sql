WITH {{shown_values}},
plotted AS (
    SELECT station, file_type, row_no FROM shown_rows WHERE ts IS NOT NULL
    QUALIFY (row_number() OVER (PARTITION BY snapshot_id ORDER BY row_no) - 1)
            % greatest(1, count(*) OVER (PARTITION BY snapshot_id) // 1000) = 0),
charted AS (
    SELECT station,
           CASE WHEN file_type = 'SD' AND variable SIMILAR TO '(glo|dir|dif)_(avg|std)' THEN 'solar'
                WHEN file_type = 'SD' AND variable SIMILAR TO 'lw_.*_(avg|std)' THEN 'longwave'
                WHEN file_type = 'MD' AND variable IN ('tp_sfc', 'humid', 'press', 'rain')
                THEN 'weather'
                WHEN file_type = 'WD' AND variable SIMILAR TO 'w[sd](25|50)_.*'
                THEN 'wind_' || variable[3:4]
                WHEN variable SIMILAR TO 'w[sd]10_.*' AND file_type = if(
                    station IN (SELECT station FROM snapshot_rows WHERE file_type = 'MD'), 'MD', 'WD')
                THEN 'wind_10' END AS family,
           variable, row_no, ts, reading
    FROM shown_values SEMI JOIN plotted USING (station, file_type, row_no))
FROM charted WHERE family IS NOT NULL
