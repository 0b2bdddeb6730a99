-- value as an integer.
CASE WHEN value = floor(value) THEN try_cast(value AS INTEGER) END
