"""SQL expressions that derive series type properties from the ``file_type`` column."""

from __future__ import annotations

from collections.abc import Callable

from stationlake.functions.sql import text_literal
from stationlake.functions.times import midnight_of, minutes
from stationlake.schemas import SERIES_TYPES, SeriesType


def case_by_file_type(build_expr: Callable[[SeriesType], object]) -> str:
    """Build a CASE expression on ``file_type`` that is null for types without a cadence."""
    cases = (
        f"WHEN '{code}' THEN {build_expr(series)}"
        for code, series in SERIES_TYPES.items()
    )
    return f"(CASE file_type {' '.join(cases)} END)"


HAS_CADENCE = f"file_type IN ({', '.join(map(text_literal, SERIES_TYPES))})"
CADENCE_MINUTES = case_by_file_type(lambda series: series.cadence_minutes)
CADENCE = minutes(CADENCE_MINUTES)
ROWS_PER_DAY = case_by_file_type(lambda series: series.rows_per_day)
TYPE_NAME = case_by_file_type(lambda series: text_literal(series.folder_name))


def day_validation_status(n_rows: str, last_ts: str, has_bad_interval: str) -> str:
    """Return the first validation failure for a day's rows, or ``'ok'``."""
    is_end_of_day = f"{last_ts} + {CADENCE} = {midnight_of(last_ts)} + INTERVAL '1' DAY"
    return f"""
        CASE WHEN {n_rows} < {ROWS_PER_DAY} THEN 'too_few'
             WHEN {n_rows} > {ROWS_PER_DAY} THEN 'too_many'
             WHEN ({is_end_of_day}) IS NOT TRUE THEN 'wrong_last'
             WHEN {has_bad_interval} THEN 'bad_interval'
             ELSE 'ok' END"""
