"""Builders for scalar Spark SQL expressions.

Each function takes SQL expression strings, usually column names, and returns an expression string
for ``selectExpr``, ``where``, ``expr`` or ``spark.sql``. The expressions run entirely in the JVM,
return null for invalid input regardless of ANSI mode, and do not depend on the session time zone.
"""
