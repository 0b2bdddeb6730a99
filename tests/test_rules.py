"""Unit tests for operator rules, each using a minimal input."""

from __future__ import annotations
from datetime import date, datetime, timedelta

from stationlake.operators import alignment, climate, coverage, monitor, quality
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    table,
    make_weather_day_lines,
)

MIDNIGHT = datetime(2024, 1, 1)
DAY = make_weather_day_lines(MIDNIGHT)
NEXT_DAY = make_weather_day_lines(MIDNIGHT + timedelta(days=1))


def at(minutes: float) -> datetime:
    return MIDNIGHT + timedelta(minutes=minutes)


def weather(spark, *rows: tuple):
    """Build a ``weather_base`` DataFrame from (acronym, minutes after ``MIDNIGHT``, temperature)."""
    records = [
        {"acronym": acronym, "ts": at(minutes), "tp_sfc": value}
        for acronym, minutes, value in rows
    ]
    return table(spark, "weather_base", records)


def test_stuck_runs_span_days_and_break_on_intervening_readings(spark):
    multi_day_run = [("DAYS", 10 * step, 5.0) for step in range(-3, 300)]
    interrupted_run = [
        ("BROKEN", minutes, 5.0) for minutes in (0, 1, *range(10, 130, 10))
    ]
    short_run = [("SHORT", 10 * step, 5.0) for step in range(-5, 6)] * 2
    assert collect_sorted_rows(
        quality.find_stuck_runs(
            weather(spark, *multi_day_run, *interrupted_run, *short_run)
        )
    ) == [
        ("BROKEN", "tp_sfc", at(10), at(120), 12, 5.0),
        ("DAYS", "tp_sfc", at(-30), at(2990), 303, 5.0),
    ]


def test_resampling_interpolates_gaps_up_to_one_hour_across_midnight(spark):
    weather_df = weather(
        spark, ("A", -25, 0.0), ("A", 35, 5.0), ("A", 35, 7.0), ("A", 100, 9.0)
    )
    interpolated_rows = [
        ("A", at(minutes), (minutes + 25) / 10, True) for minutes in range(-20, 31, 10)
    ]
    expected = [*interpolated_rows, ("A", at(100), 9.0, False)]
    assert_same_rows(alignment.resample_to_grid(weather_df, "tp_sfc"), expected)


def test_as_of_join_matches_latest_row_within_tolerance_and_preserves_nulls(spark):
    right_df = weather(
        spark, ("A", -30, 1.0), ("A", 40, 2.0), ("A", 50, None), ("B", 0, 9.0)
    )
    left_df = weather(
        spark, *(("A", minutes, None) for minutes in (-31, 29, 30, 40, 55))
    )
    joined_df = alignment.join_as_of(
        left_df.select("acronym", "ts"),
        right_df.select("acronym", "ts", "tp_sfc"),
        "taken",
        60,
    )
    assert [row[2:] for row in collect_sorted_rows(joined_df)] == [
        (None, None),
        (at(-30), 1.0),
        (None, None),
        (at(40), 2.0),
        (at(50), None),
    ]


def test_off_grid_timestamps_close_or_shorten_outages(spark):
    minutes = (0, 10, 15, 25, 30, 40.5, 3000, 3010, 3010)
    outages_df = coverage.find_outages(
        {"MD": weather(spark, *(("A", m, 1.0) for m in minutes))}
    )
    assert collect_sorted_rows(outages_df) == [
        ("MD", "A", at(30), at(40.5), 1, 2),
        ("MD", "A", at(40.5), at(3000), 295, 1),
    ]


def test_mean_wind_direction_is_null_for_opposing_winds_and_zero_for_north(spark):
    directions_by_station = {
        "CANCEL": (90.0, 270.0),
        "NORTH": (350.0, 10.0),
        "WEST": (270.0, 270.0),
    }
    rows = [
        {
            "acronym": acronym,
            "ts": at(600 + 10 * step),
            "ws10_avg": 2.0,
            "wd10_avg": direction,
        }
        for acronym, directions in directions_by_station.items()
        for step, direction in enumerate(directions)
    ]
    daily_df = climate.aggregate_daily_weather(
        table(spark, "weather_base", rows)
    ).select("acronym", "wd_mean")
    assert_same_rows(daily_df, [("CANCEL", None), ("NORTH", 0.0), ("WEST", 270.0)])


def test_long_series_are_downsampled_with_integer_stride(spark, tight_limits):
    sizes_expr = "explode(array(1000, 1999, 2000, 4320)) AS snapshot_id"
    series_df = spark.sql(f"SELECT {sizes_expr}").selectExpr(
        "snapshot_id", "explode(sequence(3, 3 * snapshot_id, 3)) AS row_no"
    )
    counts_df = (
        monitor.mark_plotted(series_df).filter("plotted").groupBy("snapshot_id").count()
    )
    assert collect_sorted_rows(counts_df) == [
        (1000, 1000),
        (1999, 1999),
        (2000, 1000),
        (4320, 1080),
    ]
