"""Completeness, availability and gap analysis for the base tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stationlake.functions import cadence, times
from stationlake.functions.numbers import is_finite
from stationlake.functions.sql import add_columns, named_columns, union_all
from stationlake.operators.fetches import filter_timestamped_lines
from stationlake.operators.readings import (
    MEASUREMENT_NAMES,
    union_bases,
    union_measurements,
)
from stationlake.scaling.ordering import find_consecutive_ranges, number_rows
from stationlake.schemas import ABSENT_SENSOR, FAILED_READING

_SERIES_KEY = ("file_type", "acronym")


def build_completeness_calendar(base_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the fraction of populated time slots per series for every date in months with data.

    Each hour's slots are encoded as a bitmask, so its rows are combined before the shuffle.
    """
    on_grid = times.is_on_grid("ts", cadence.CADENCE_MINUTES)
    daily_counts = (
        add_columns(union_bases(base_tables), stray_ts=f"if({on_grid}, NULL, ts)")
        .groupBy(
            *_SERIES_KEY,
            *named_columns(obs_date=times.date_of("ts"), hour="hour(ts)"),
            "stray_ts",
        )
        .agg(
            *named_columns(
                n="count(*)",
                slots="bit_or(shiftleft(bigint(stray_ts IS NULL), minute(ts)))",
            )
        )
        .groupBy(*_SERIES_KEY, "obs_date")
        .agg(
            *named_columns(
                counts="array(sum(n), sum(bit_count(slots)), count(stray_ts))"
            )
        )
    )
    date_spine = (
        daily_counts.groupBy(
            *_SERIES_KEY, *named_columns(month=times.month_of("obs_date"))
        )
        .agg(
            *named_columns(
                by_date="map_from_entries(collect_list(struct(obs_date, counts)))"
            )
        )
        .selectExpr(
            *_SERIES_KEY,
            "by_date",
            "explode(sequence(month, last_day(month))) AS obs_date",
        )
    )
    return add_columns(
        date_spine, counts="coalesce(by_date[obs_date], array(0L, 0L, 0L))"
    ).selectExpr(
        *_SERIES_KEY,
        "obs_date",
        "counts[0] AS n_rows",
        "counts[1] AS n_slots",
        "counts[2] AS n_off_grid",
        f"counts[1] / {cadence.ROWS_PER_DAY} AS completeness",
    )


def _find_contiguous_spans(base_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Collapse each series into spans of timestamps one sampling interval apart.

    A typical day has only a few spans.
    """
    with_slot = add_columns(
        union_bases(base_tables),
        slot=f"{times.minute_of_day('ts')} DIV {cadence.CADENCE_MINUTES}",
    )
    with_origin = add_columns(with_slot, origin=f"ts - {cadence.CADENCE} * slot")
    return find_consecutive_ranges(
        with_origin, [*_SERIES_KEY, "origin"], "slot"
    ).select(
        *_SERIES_KEY,
        *named_columns(
            obs_date=times.date_of("origin"),
            first_after=f"origin + {cadence.CADENCE} * first",
            last_ts=f"origin + {cadence.CADENCE} * last",
        ),
    )


def find_outages(base_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find gaps longer than the sampling interval in each series, ranked longest first.

    Intraday gaps are detected from each date's spans, and gaps across midnight from one span per
    date. This avoids sorting a station's full history in a single task.
    """
    daily_window = (
        "PARTITION BY acronym, file_type, obs_date ORDER BY first_after ROWS BETWEEN"
    )
    spans = add_columns(
        _find_contiguous_spans(base_tables),
        reached=f"max(last_ts) OVER ({daily_window} UNBOUNDED PRECEDING AND 1 PRECEDING)",
        date_end=f"max(last_ts) OVER ({daily_window} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    ).filter(f"reached IS NULL OR first_after - reached > {cadence.CADENCE}")
    first_span_partition = (
        "PARTITION BY acronym, file_type, if(reached IS NULL, NULL, obs_date)"
    )
    gap_start = f"coalesce(reached, lag(date_end) OVER ({first_span_partition} ORDER BY first_after))"
    gaps = spans.selectExpr(
        *_SERIES_KEY, f"{gap_start} AS last_before", "first_after"
    ).filter(f"first_after - last_before > {cadence.CADENCE}")
    duration_us = times.micros_between("last_before", "first_after")
    with_duration = add_columns(
        gaps,
        n_lost=f"({duration_us} - 1) DIV (60000000 * {cadence.CADENCE_MINUTES})",
        shortness=f"-{duration_us}",
    )
    ranked = number_rows(
        with_duration, ["shortness", "last_before"], "length_rank", group=_SERIES_KEY
    )
    return ranked.drop("shortness")


def compute_availability(base_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count valid, failed, absent and empty values per series, month and measurement.

    Rows are pre-aggregated by their combination of value states. A month has few distinct
    combinations, which keeps the explode to one row per measurement small.
    """
    valid = "0Y"
    failed = "1Y"
    absent = "2Y"
    empty = "3Y"
    state_expr = f"""
        CASE WHEN cell = {FAILED_READING} THEN {failed} WHEN cell = {ABSENT_SENSOR} THEN {absent}
             WHEN {is_finite("cell")} THEN {valid} ELSE {empty} END"""
    group_cols = (*_SERIES_KEY, "month_start")
    return (
        add_columns(union_measurements(base_tables), month_start=times.month_of("ts"))
        .groupBy(
            *group_cols,
            *named_columns(states=f"transform(cells, cell -> {state_expr})"),
        )
        .agg(*named_columns(n="count(*)"))
        .selectExpr(*group_cols, "n", "posexplode_outer(states) AS (position, state)")
        .groupBy(*group_cols, *named_columns(variable=f"{MEASUREMENT_NAMES}[position]"))
        .agg(
            *named_columns(
                n_valid=f"sum(if(state = {valid}, n, 0))",
                n_failed=f"sum(if(state = {failed}, n, 0))",
                n_absent=f"sum(if(state = {absent}, n, 0))",
                n_empty=f"sum(if(state = {empty}, n, 0))",
                valid_share=f"sum(if(state = {valid}, n, 0)) / sum(n)",
            )
        )
    )


def count_recoverable_slots(
    lines: DataFrame, base_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count slots present in logger files but missing from the base table, per series and date.

    Daily validation rejects a whole day for one invalid row, so this shows where repairs would
    recover data. Both sides are reduced to hourly bitmasks and compared bitwise to avoid a join.
    """
    raw_readings = filter_timestamped_lines(
        lines.filter(cadence.HAS_CADENCE)
    ).selectExpr("file_type", "upper(station) AS acronym", "ts", "true AS is_logged")
    slots = add_columns(
        union_all([raw_readings, union_bases(base_tables)]),
        bit=f"shiftleft(bigint({times.is_on_grid('ts', cadence.CADENCE_MINUTES)}), minute(ts))",
    )
    return (
        slots.groupBy(
            *_SERIES_KEY, *named_columns(obs_date=times.date_of("ts"), hour="hour(ts)")
        )
        .agg(
            *named_columns(
                logged="bit_or(if(is_logged, bit, 0))",
                based="bit_or(if(is_logged, 0, bit))",
            )
        )
        .groupBy(*_SERIES_KEY, "obs_date")
        .agg(
            *named_columns(
                n_in_base="sum(bit_count(based))",
                n_recoverable="sum(bit_count(logged & ~based))",
                n_lost=f"{cadence.ROWS_PER_DAY} - sum(bit_count(logged | based))",
            )
        )
        .filter("n_recoverable > 0")
    )
