-- cell as a number.
CASE WHEN regexp_full_match(trim(cell, {{space}}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND isfinite(try_cast(trim(cell, {{space}}) AS DOUBLE))
     THEN try_cast(trim(cell, {{space}}) AS DOUBLE) END
