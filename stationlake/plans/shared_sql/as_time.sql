-- cell as a time.
CASE WHEN regexp_full_match(
        trim(cell, {{space}}), '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
      AND trim(cell, {{space}}) NOT LIKE '0000%'
     THEN try_cast(trim(cell, {{space}}) AS TIMESTAMP) END
