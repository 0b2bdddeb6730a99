-- The select list that reduces a base to one reading per station and time.
acronym, ts, avg(
    CASE WHEN isfinite(COLUMNS(* EXCLUDE (acronym, ts)))
          AND COLUMNS(* EXCLUDE (acronym, ts)) NOT IN (3333, -5555)
         THEN COLUMNS(* EXCLUDE (acronym, ts)) END)
