"""Time series alignment: resampling, hourly aggregation, as-of joins and time zone conversion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stationlake.functions import times
from stationlake.functions.sql import add_columns, named_columns, union_all
from stationlake.operators.readings import get_reading_times, deduplicate_readings
from stationlake.schemas import READING_KEY, WEATHER

# Hourly table columns for each base table: (row count column, measurement columns).
HOURLY_COLUMNS = {
    "SD": ("n_solar", ("glo_avg", "dif_avg", "dir_avg")),
    "MD": ("n_weather", ("tp_sfc", "humid_sfc", "press", "rain")),
    "WD": ("n_wind", ("ws50_avg",)),
}
_SUMMED_COLUMNS = {"rain"}

_GRID_ORIGIN = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"
_STATION_DAY_WINDOW = "OVER (PARTITION BY acronym, day ORDER BY ts)"


def _bucket_by_day(df: DataFrame, lookback_minutes: int) -> DataFrame:
    """Bucket rows by ``day``, replicating them into later days whose lookback includes them.

    This gives a window over station and day enough history while keeping partition sizes bounded.
    """
    last_date = times.date_of(f"ts + {times.minutes(lookback_minutes)}")
    n_extra_days = f"datediff({last_date}, {times.date_of('ts')})"
    replicated = add_columns(df, days_later=f"explode(sequence(0, {n_extra_days}))")
    return add_columns(replicated, day=f"date_add({times.date_of('ts')}, days_later)")


def convert_to_local_time(
    base: DataFrame, timezone: str = times.LOCAL_ZONE
) -> DataFrame:
    """Return each reading's local timestamp, local date and UTC offset in ``timezone``."""
    return add_columns(
        add_columns(get_reading_times(base), local_ts=times.local_time("ts", timezone)),
        local_date=times.date_of("local_ts"),
        offset_minutes=f"int((local_ts - ts) DIV {times.minutes(1)})",
    )


def resample_to_grid(
    base: DataFrame,
    variable: str,
    cadence_minutes: int = WEATHER.cadence_minutes,
    max_gap_minutes: int = 60,
) -> DataFrame:
    """Resample ``variable`` to a regular time grid using linear interpolation.

    Interpolated rows are flagged ``is_filled``. Gaps over ``max_gap_minutes`` are not filled.
    """
    step_us, max_gap_us = (
        60_000_000 * minutes for minutes in (cadence_minutes, max_gap_minutes)
    )
    observed = add_columns(
        deduplicate_readings(base, variable).filter(f"{variable} IS NOT NULL"),
        at=times.micros_between(_GRID_ORIGIN, "ts"),
    )
    with_previous = add_columns(
        _bucket_by_day(observed, max_gap_minutes),
        before_at=f"lag(at) {_STATION_DAY_WINDOW}",
        before=f"lag({variable}) {_STATION_DAY_WINDOW}",
    ).filter("days_later = 0")
    # Each reading emits all slots since the previous reading if the gap is within the limit.
    # Otherwise it emits only its own slot, provided it falls on the grid.
    slot_ranges = add_columns(
        with_previous,
        first_slot=f"if(at - before_at <= {max_gap_us}, before_at, at - 1) DIV {step_us} + 1",
        last_slot=f"at DIV {step_us}",
    ).filter("first_slot <= last_slot")
    slot_expr = (
        f"explode(sequence(first_slot * {step_us}, last_slot * {step_us}, {step_us}L))"
    )
    interpolated = (
        f"before + ({variable} - before) * (slot - before_at) / (at - before_at)"
    )
    return add_columns(slot_ranges, slot=slot_expr).selectExpr(
        "acronym",
        f"{_GRID_ORIGIN} + INTERVAL '0.000001' SECOND * slot AS ts",
        f"if(slot = at, {variable}, {interpolated}) AS {variable}",
        "slot != at AS is_filled",
    )


def join_as_of(
    left: DataFrame, right: DataFrame, matched_ts_col: str, max_age_minutes: int
) -> DataFrame:
    """As-of join each ``left`` row to the station's latest ``right`` row at or before its time.

    The match must be less than ``max_age_minutes`` old. Its timestamp is added as
    ``matched_ts_col``, and all added columns are null if there is no match. ``right`` must be
    unique by station and timestamp.
    """
    value_cols = [name for name in right.columns if name not in READING_KEY]
    candidates = right.selectExpr(
        *READING_KEY, f"struct({', '.join(['ts', *value_cols])}) AS offer"
    )
    combined = union_all(
        [
            add_columns(left, day=times.date_of("ts")),
            _bucket_by_day(candidates, max_age_minutes),
        ]
    )
    is_fresh = f"ts - latest.ts < {times.minutes(max_age_minutes)}"
    matched = add_columns(
        combined, latest=f"last(offer, true) {_STATION_DAY_WINDOW}"
    ).filter("offer IS NULL")
    return add_columns(matched, latest=f"if({is_fresh}, latest, NULL)").selectExpr(
        *left.columns,
        f"latest.ts AS {matched_ts_col}",
        *(f"latest.{name}" for name in value_cols),
    )


def aggregate_hourly(base_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate all base tables to one row per station and hour, using a union to avoid joins."""
    combined = union_all(
        add_columns(
            deduplicate_readings(base_tables[code], *columns), file_type=f"'{code}'"
        )
        for code, (_, columns) in HOURLY_COLUMNS.items()
    )
    count_exprs = {
        name: f"count_if(file_type = '{code}')"
        for code, (name, _) in HOURLY_COLUMNS.items()
    }
    value_exprs = {
        name: f"sum({name})" if name in _SUMMED_COLUMNS else f"avg({name})"
        for _, columns in HOURLY_COLUMNS.values()
        for name in columns
    }
    grouped = combined.groupBy(
        "acronym", *named_columns(hour_start=times.hour_start("ts"))
    )
    return grouped.agg(*named_columns(**count_exprs, **value_exprs))
