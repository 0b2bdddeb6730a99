WITH {{shown_rows}}
SELECT {{typed_columns}}
FROM (FROM shown_rows QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY row_no) <= 20)
