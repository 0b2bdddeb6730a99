WITH {{shown_rows}}
SELECT {{typed_columns}} FROM shown_rows
