"""Data quality checks for readings in the base tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from stationlake.functions.numbers import null_if_invalid
from stationlake.functions.sql import add_columns, named_columns
from stationlake.functions.times import date_of, minute_of_day, minutes
from stationlake.operators.readings import (
    MEASUREMENT_NAMES,
    ROUNDING_MARGIN,
    union_bases,
    union_measurements,
    unpivot_valid_values,
)
from stationlake.scaling import medians
from stationlake.scaling.joins import Lookup
from stationlake.schemas import CLOCK_FIELDS, READING_KEY, WEATHER

AIR_VARIABLES = ("tp_sfc", "humid_sfc", "press")

# Skew threshold. A station-day has 144 time slots, so only a clock reset gives it this many rows.
CROWDED_DAY_ROWS = 200_000


def find_clock_mismatches(bases: Mapping[str, DataFrame]) -> DataFrame:
    """Return readings whose logger year, day or minute does not match their timestamp."""
    mismatches = add_columns(
        union_bases(bases, *CLOCK_FIELDS.values()),
        bad_year="obs_year IS DISTINCT FROM year(ts)",
        bad_day="obs_day IS DISTINCT FROM dayofyear(ts)",
        bad_min=f"obs_min IS DISTINCT FROM {minute_of_day('ts')}",
    ).filter("bad_year OR bad_day OR bad_min")
    return mismatches.groupBy(*mismatches.columns).agg(
        *named_columns(n_rows="count(*)")
    )


def find_conflicts(bases: Mapping[str, DataFrame]) -> DataFrame:
    """Return keys with conflicting measurements in a base table, and the columns that differ.

    A key-only scan finds duplicate keys first, so only their rows are compared.
    """
    key = ["file_type", *READING_KEY]
    duplicate_keys = Lookup(
        union_bases(bases).groupBy(*key).count().filter("count > 1").drop("count")
    )
    duplicate_rows = duplicate_keys.attach(union_measurements(bases), key, "left_semi")
    versions = duplicate_rows.groupBy(
        *key,
        *named_columns(cells=f"transform(cells, cell -> {null_if_invalid('cell')})"),
    ).agg(*named_columns(n="count(*)"))
    has_conflict = "min(cell) != max(cell) OR count(cell) NOT IN (0, count(*))"
    name_expr = f"{MEASUREMENT_NAMES}[position]"
    return (
        versions.selectExpr(*key, "n", "posexplode_outer(cells) AS (position, cell)")
        .groupBy(*key, "position")
        .agg(
            *named_columns(n_rows="sum(n)", n_versions="count(*)", differs=has_conflict)
        )
        .filter("differs")
        .groupBy(*key, "n_rows", "n_versions")
        .agg(
            *named_columns(
                differing_columns=f"array_join(sort_array(collect_list({name_expr})), ',')"
            )
        )
    )


def _merge_adjacent_runs(
    pieces: DataFrame, scope: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Merge each segment flagged ``continues`` into the previous one, partitioned by ``scope``."""
    window = f"OVER (PARTITION BY {', '.join(scope)} ORDER BY first_ts)"
    return (
        add_columns(pieces, run=f"count_if(continues IS NOT TRUE) {window}")
        .groupBy(*scope, "run", "stuck_value")
        .agg(
            *named_columns(
                first_ts="min(first_ts)", last_ts="max(last_ts)", **extra_aggs
            )
        )
    )


def find_stuck_runs(
    weather_base: DataFrame,
    variables: Sequence[str] = AIR_VARIABLES,
    min_values: int = 12,
) -> DataFrame:
    """Return runs in which a sensor reports an identical value at consecutive time steps.

    Runs are first detected per day. Only long runs and each day's first and last run, which may
    continue across midnight, are then merged over the station's full history.
    """
    if min_values < 2:
        raise ValueError("A run has at least two values")
    sensor_key = ["acronym", "variable"]
    step = minutes(WEATHER.cadence_minutes)
    run_length = f"(last_ts - first_ts) DIV {step} + 1"
    deduplicated = weather_base.groupBy(*READING_KEY).agg(
        *named_columns(**{name: f"min({null_if_invalid(name)})" for name in variables})
    )
    day_window = "OVER (PARTITION BY acronym, variable, day ORDER BY first_ts)"
    readings = add_columns(
        unpivot_valid_values(deduplicated, variables).select(
            *sensor_key,
            *named_columns(day=date_of("ts"), first_ts="ts", stuck_value="reading"),
        ),
        last_ts="first_ts",
        continues=f"""
            stuck_value = lag(stuck_value) {day_window}
            AND first_ts - lag(first_ts) {day_window} = {step}""",
        recurs=f"stuck_value = lead(stuck_value) {day_window}",
    )
    # The flags are null at day boundaries. A row with both flags false is not part of any run.
    daily_runs = _merge_adjacent_runs(
        readings.filter("continues IS NOT FALSE OR recurs IS NOT FALSE"),
        [*sensor_key, "day"],
        opens_day="bool_or(continues IS NULL)",
        ends_day="bool_or(recurs IS NULL)",
    ).filter(f"opens_day OR ends_day OR {run_length} >= {min_values:d}")
    history_window = "OVER (PARTITION BY acronym, variable ORDER BY first_ts)"
    crosses_midnight = f"""
        opens_day AND stuck_value = lag(stuck_value) {history_window}
        AND first_ts - lag(last_ts) {history_window} = {step}"""
    return (
        _merge_adjacent_runs(
            add_columns(daily_runs, continues=crosses_midnight), sensor_key
        )
        .selectExpr(
            *sensor_key,
            "first_ts",
            "last_ts",
            f"{run_length} AS n_values",
            "stuck_value",
        )
        .filter(f"n_values >= {min_values:d}")
    )


def _with_daily_mad(
    readings: DataFrame, with_median: Callable[..., DataFrame]
) -> DataFrame:
    group_key = ["acronym", "day", "variable"]
    readings_with_median = with_median(readings, group_key, "reading", "day_median")
    deviations = add_columns(readings_with_median, distance="abs(reading - day_median)")
    return with_median(deviations, group_key, "distance", "day_mad")


def find_daily_outliers(
    weather_base: DataFrame,
    variables: Sequence[str] = (*AIR_VARIABLES, "ws10_avg"),
    factor: float = 3,
) -> DataFrame:
    """Return values more than ``factor`` median absolute deviations from the exact daily median."""
    skewed_days = Lookup(
        weather_base.groupBy("acronym", *named_columns(day=date_of("ts")))
        .count()
        .filter(f"count > {CROWDED_DAY_ROWS}")
    )
    readings = add_columns(
        unpivot_valid_values(weather_base, variables).distinct(), day=date_of("ts")
    )
    if skewed_days.max_bytes:
        regular_readings, skewed_readings = (
            skewed_days.attach(
                readings, ["acronym", "day"], join_type, salt_by="reading"
            )
            for join_type in ("left_anti", "left_semi")
        )
        readings_with_mad = _with_daily_mad(
            regular_readings, medians.with_median
        ).unionByName(
            _with_daily_mad(skewed_readings, medians.with_median_of_large_groups)
        )
    else:
        readings_with_mad = _with_daily_mad(readings, medians.with_median)
    return readings_with_mad.filter(
        f"day_mad > 0 AND distance - {factor} * day_mad > {ROUNDING_MARGIN}"
    ).select("acronym", "variable", "ts", "reading", "day_median", "day_mad")
