"""Boundary-value tests on small synthetic inputs with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from stationlake.plans import (
    climate,
    ingest,
    inventory,
    monitor,
    quality,
    solar,
)
from tests.support import (
    NOW,
    assert_same_rows,
    make_logger_file_rows,
    collect_sorted_rows,
    table,
    make_weather_day_lines,
)

NOON = datetime(2024, 1, 15, 12)
EQUATOR_SITES = [(1, "AB", 0.0, 0.0), (2, "CD", 0.0, 0.0), (3, "EF", 0.0, 0.0)]


@pytest.fixture
def ask(spark):
    """Return a function that runs a query on the given rows, with all other tables empty."""
    return lambda query, **rows_by_table: query(
        spark, lambda name: table(spark, name, rows_by_table.get(name, []))
    )


def make_series_rows(
    columns: str, values, acronym: str = "AB", start: datetime = NOON
) -> list[dict]:
    """Build base table rows at one-minute intervals."""
    return [
        {
            "acronym": acronym,
            "ts": start + timedelta(minutes=offset),
            **dict(zip(columns.split(), row)),
        }
        for offset, row in enumerate(values)
    ]


def make_snapshot_rows(snapshot_id: int, *rows: dict) -> list[dict]:
    metadata = {
        "snapshot_id": snapshot_id,
        "station": "ab",
        "file_type": "MD",
        "written_at": NOW,
    }
    return [{**metadata, "row_no": row_no, **row} for row_no, row in enumerate(rows, 1)]


def make_csv_file_rows(path: str, *lines: str) -> list[tuple]:
    return [(path, *line) for line in enumerate(["acronym,timestamp", *lines], 1)]


def test_variable_stats_include_sentinels_and_use_inclusive_72_hour_lookback(ask):
    at_cutoff = {"time_text": "2024-01-28 00:00:00"}
    before_cutoff = {"time_text": "2024-01-27 23:59:59"}
    rows = make_snapshot_rows(1, at_cutoff | {"rain": "9"}) + make_snapshot_rows(
        2,
        before_cutoff | {"rain": "100"},
        at_cutoff | {"rain": "1", "press": "3333", "humid": "0.1", "tp_sfc": "NAN"},
        at_cutoff | {"rain": " 3 ", "press": "INF", "humid": "0.1"},
    )
    expected = [
        ("ab", "MD", "rain", 2, 2.0, 1.0, 3.0, math.sqrt(2)),
        ("ab", "MD", "press", 1, 3333.0, 3333.0, 3333.0, None),
        ("ab", "MD", "humid", 2, 0.1, 0.1, 0.1, 0.0),
    ]
    assert_same_rows(ask(monitor.variable_stats, snapshot_rows=rows), expected)


def test_preview_returns_first_20_recent_readings(ask):
    recent_rows = [
        {"time_text": "2024-01-30 00:00:00", "rain": str(n)} for n in range(21)
    ]
    rows = make_snapshot_rows(
        1, {"time_text": "2024-01-01 00:00:00"}, {"time_text": "TS"}, *recent_rows
    )
    expected = [
        (n + 3, n, "processed_data_AB_MD_20240131_000000.parquet") for n in range(21)
    ]
    for query, n_rows in ((monitor.recent_readings, 21), (monitor.preview_rows, 20)):
        result_df = ask(query, snapshot_rows=rows).select(
            "row_no", "rain", "source_file"
        )
        assert collect_sorted_rows(result_df) == expected[:n_rows]


def test_outliers_exceed_three_median_absolute_deviations(ask):
    """The median is 10, with absolute deviations 0, 1, 1, 1, 1, 3 and 3.5. Pressure has zero MAD."""
    temperatures = [7, 9, 9, 10, 11, 11, 13.5, 3333]
    rows = make_series_rows("tp_sfc press", zip(temperatures, [900] * 7 + [1]))
    result_df = ask(quality.mad_outliers, weather_base=rows + rows[6:7] * 5)
    assert collect_sorted_rows(result_df) == [
        ("AB", "tp_sfc", rows[6]["ts"], 13.5, 10, 1)
    ]


def test_radiation_closure_limits_are_inclusive(ask):
    columns = "glo_avg dif_avg dir_avg"
    readings = [(glo, 100, 0) for glo in (94, 95, 105, 110)]
    rows = make_series_rows(columns, [*readings, (10, 50, 0), (10, 100, 3333)])
    rows += make_series_rows(
        columns, readings, start=NOON.replace(hour=0)
    ) + make_series_rows(columns, readings, "ZZ")
    result_df = ask(
        solar.radiation_closure_check, solar_base=rows, station_sites=EQUATOR_SITES
    )
    assert_same_rows(result_df, [("AB", NOON.date(), 4, 1, 1, 1.01)])


def test_calibration_requires_30_readings_and_one_watt_range(ask):
    columns = "glo_avg dif_avg dir_avg"
    linear_readings = [
        (2 * x + 5 + error, x, 0) for x in range(15) for error in (-1, 1)
    ]
    rows = make_series_rows(columns, [*linear_readings, (1501, 5, 0), (5, -0.1, 0)])
    rows += make_series_rows(columns, linear_readings[1:], "CD")
    rows += make_series_rows(columns, [(5, 0, 0), (9, 0.9, 0)] * 15, "EF")
    result_df = ask(
        solar.calibrate_global_sensor, solar_base=rows, station_sites=EQUATOR_SITES
    )
    month, null_fit = date(2024, 1, 1), (None,) * 3
    expected = [("AB", month, 30, 2.0, 5.0, 1.0), ("CD", month, 29, *null_fit)]
    assert_same_rows(result_df, [*expected, ("EF", month, 30, *null_fit)])


def test_irradiance_limits_reduce_to_constant_terms_at_night(ask):
    rows = make_series_rows(
        "glo_avg", zip([-4.1, -4, -2, 50, 100, 100.1, 3333]), start=NOON.replace(hour=0)
    )
    result_df = ask(
        solar.irradiance_limit_flags, solar_base=rows, station_sites=EQUATOR_SITES
    )
    expected = [
        (-4.1, "impossible"),
        (-4, "rare"),
        (100, "rare"),
        (100.1, "impossible"),
    ]
    assert collect_sorted_rows(result_df.select("reading", "flag")) == expected


def test_wind_rose_assigns_bin_edges_to_next_sector_and_speed_class(ask):
    valid_readings = [(0.49, 90), (0.5, 348.75), (1.99, 360), (2, 11.25), (75, 348.74)]
    rows = make_series_rows(
        "ws25_avg wd25_avg", [*valid_readings, (75.1, 0), (1, -0.1), (1, None)]
    )
    assert collect_sorted_rows(ask(climate.wind_rose, wind_base=rows + rows)) == [
        ("AB", 25, -1, 0, 1, 0.2),
        ("AB", 25, 0, 0, 2, 0.4),
        ("AB", 25, 1, 1, 1, 0.2),
        ("AB", 25, 15, 6, 1, 0.2),
    ]


def test_wind_shear_averages_conflicting_rows(ask):
    columns = "ws10_avg ws25_avg ws50_avg"
    rows = make_series_rows(
        columns, [(1, 3, 4), (3, 5, 15), (1, 1, 75.1)]
    ) + make_series_rows(columns, [(1, 3333, 6)])
    rows += make_series_rows(columns, [(0, 0, 75)], "CD")
    expected = [
        ("AB", 12, 2, 2.0, 4.0, 10.0, 1.0, 0.6125 * (5**3 + 15**3) / 2),
        ("CD", 12, 1, 0.0, 0.0, 75.0, None, 0.6125 * 75**3),
    ]
    assert_same_rows(ask(climate.wind_shear_profile, wind_base=rows), expected)


def test_landed_status_requires_size_over_100_bytes_and_age_under_10_minutes(ask):
    listing = [
        ("raw/a/A.DAT", 101, NOW - timedelta(minutes=5)),
        ("raw/b/B.DAT", 100, NOW - timedelta(minutes=5)),
        ("raw/c/C.DAT", 101, NOW - timedelta(minutes=10)),
        ("raw/d/old/D.DAT", 101, NOW),
    ]
    manifest = [(station, "", ["X.DAT"], station != "e") for station in "abcde"]
    expected_statuses = ["landed", "existing", "existing", "existing", "no_folder"]
    audit_df = ask(
        inventory.arrival_audit, station_manifest=manifest, file_listing=listing
    )
    assert collect_sorted_rows(audit_df) == [
        (*row, False) for row in zip("abcde", expected_statuses)
    ]
    backfill_df = ask(
        ingest.backfill_candidates, station_manifest=manifest, file_listing=listing
    )
    assert collect_sorted_rows(backfill_df) == [("b", "X.DAT"), ("d", "X.DAT")]


def test_headers_are_missing_if_absent_null_or_empty(ask):
    file_names = [
        "A_SD.DAT",
        "A_MD.DAT",
        "A_WD.DAT",
        "A_TD.DAT",
        "A_TD_2.DAT",
        "typeless",
    ]
    result_df = ask(
        ingest.missing_headers,
        station_manifest=[("a", "", file_names), ("off", "", file_names, False)],
        header_registry=[("a", "SD", ["x"]), ("a", "MD", []), ("a", "WD", None)],
    )
    assert collect_sorted_rows(result_df) == [("a", "MD"), ("a", "TD"), ("a", "WD")]


def test_recoverable_readings_count_time_slots_present_only_in_raw_files(ask):
    midnight = NOON.replace(hour=0)
    lines = [*make_weather_day_lines(midnight)[:3] * 2, '"2024-01-15 05:05:00",1']
    result_df = ask(
        quality.recoverable_readings,
        logger_lines=make_logger_file_rows(1, "ab", lines),
        weather_base=[("AB", midnight), ("AB", NOON)],
    )
    assert collect_sorted_rows(result_df) == [("MD", "AB", NOON.date(), 2, 2, 140)]
