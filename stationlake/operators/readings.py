"""Views of the base tables that resolve duplicate and conflicting rows before aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stationlake.functions.cadence import case_by_file_type
from stationlake.functions.numbers import null_if_invalid
from stationlake.functions.sql import (
    add_columns,
    named_columns,
    text_array,
    text_literal,
    union_all,
)
from stationlake.schemas import READING_KEY, get_series_type

# A value must exceed a threshold by this margin, so rounding error cannot change the result.
ROUNDING_MARGIN = 1e-6

# SQL expression for the measurement names of the ``cells`` elements, by file type.
MEASUREMENT_NAMES = case_by_file_type(lambda series: text_array(series.measurements))


def deduplicate_readings(base: DataFrame, *measurements: str) -> DataFrame:
    """Deduplicate by station and timestamp, averaging each measurement's valid values (null if none)."""
    mean_exprs = {name: f"avg({null_if_invalid(name)})" for name in measurements}
    return base.groupBy(*READING_KEY).agg(*named_columns(**mean_exprs))


def get_reading_times(base: DataFrame) -> DataFrame:
    """Return the distinct (station, timestamp) pairs."""
    return base.select(*READING_KEY).distinct()


def unpivot_valid_values(base: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Unpivot to one row per valid value, with ``variable`` and ``reading`` columns."""
    stack_args = ", ".join(f"{text_literal(name)}, {name}" for name in variables)
    unpivot_expr = f"stack({len(variables)}, {stack_args}) AS (variable, reading)"
    return base.selectExpr(*READING_KEY, unpivot_expr).filter(
        f"{null_if_invalid('reading')} IS NOT NULL"
    )


def union_bases(bases: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the keys and given columns of the base tables, tagging each row with ``file_type``."""
    return union_all(
        base.selectExpr(
            f"{text_literal(file_type)} AS file_type", *READING_KEY, *columns
        )
        for file_type, base in bases.items()
    )


def union_measurements(bases: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_bases`` with each row's measurements packed into a ``cells`` array."""
    packed_bases = {
        file_type: add_columns(
            base, cells=f"array({', '.join(get_series_type(file_type).measurements)})"
        )
        for file_type, base in bases.items()
    }
    return union_bases(packed_bases, "cells")
