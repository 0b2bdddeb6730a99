"""Helpers for using SQL expression strings with DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def add_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is no table to stack")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prevent_pushdown(expression: str) -> str:
    """Block predicate pushdown so downstream filters do not each recompute an expensive column."""
    return f"explode(array({expression}))"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def text_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def text_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(text_literal, values))})"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC, the timestamp convention used by all tables."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime) -> str:
    return f"TIMESTAMP_NTZ '{as_utc(dt).isoformat(sep=' ')}'"
