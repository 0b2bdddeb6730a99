-- value, unless it is missing.
CASE WHEN isfinite(value) AND value NOT IN (3333, -5555) THEN value END
