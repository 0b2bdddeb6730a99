"""Tests for the refresh jobs' output files, reports and rerun behavior."""

from __future__ import annotations

import time
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from stationlake.jobs.importing import tables_with_archive
from stationlake.operators import monitor
from stationlake.operators.snapshot_columns import as_snapshot_rows
from stationlake.plans.inventory import latest_snapshot_files
from stationlake.sources.snapshots import read_latest_snapshots
from tests.support import (
    NOW,
    WEATHER_COLUMNS,
    make_logger_file_rows,
    collect_sorted_rows,
    stop,
    table,
    make_weather_day_lines,
    write_table,
)

DAY_LINES = make_weather_day_lines(datetime(2024, 1, 30))
SNAPSHOT_PATH = "interim/ab/processed_data_AB_MD_20240131_000000.parquet"


def read_snapshots(spark, folder, aliases=()):
    snapshots = read_latest_snapshots(spark, folder)
    return as_snapshot_rows(snapshots, table(spark, "column_aliases", aliases))


@pytest.fixture
def manifest(spark):
    rows = [
        ("ab", "", ["AB_MD.DAT", "AB_SD.DAT"]),
        ("cd", "", ["CD_MD.DAT"]),
        ("ef", "", ["E_X"]),
    ]
    return table(spark, "station_manifest", [*rows, ("off", "", ["OFF_MD.DAT"], False)])


@pytest.fixture
def lines(spark):
    lines_with_header = ["TIMESTAMP, a ,b,c,d,", *DAY_LINES]
    rows = (
        make_logger_file_rows(1, "ab", lines_with_header)
        + make_logger_file_rows(2, "cd", lines_with_header)
        + make_logger_file_rows(3, "off", DAY_LINES)
    )
    return table(spark, "logger_lines", rows)


@pytest.fixture
def registry(spark):
    return table(spark, "header_registry", [("ab", "MD", WEATHER_COLUMNS)])


def test_monitor_reads_all_columns_across_snapshot_schemas(spark, tmp_path):
    """Read single-file snapshots from an external writer with nonstandard column names."""
    row_by_file_type = {
        "WD": {"Hora": "2024-01-30 23:00:00", " WS50_sdt": "1.5"},
        "TD": {"t": "", "volt": 12},
    }
    (tmp_path / "interim/ab").mkdir(parents=True)
    for file_type, row in row_by_file_type.items():
        pq.write_table(
            pa.Table.from_pylist([row]),
            tmp_path / SNAPSHOT_PATH.replace("MD", file_type),
        )
    snapshots_df = read_snapshots(
        spark, str(tmp_path), [("WD", 6, "ws50_std", ["ws50_sdt"])]
    )
    stats_df = monitor.describe_variables(snapshots_df, NOW).select(
        "file_type", "variable", "mean_value"
    )
    assert collect_sorted_rows(stats_df) == [
        ("TD", "volt", 12),
        ("WD", "ws50_std", 1.5),
    ]
    wind_row = (
        monitor.get_typed_rows(snapshots_df, NOW).filter("file_type = 'WD'").first()
    )
    assert (wind_row.ts, wind_row.file_path) == (
        datetime(2024, 1, 30, 23),
        SNAPSHOT_PATH.replace("MD", "WD"),
    )
    assert wind_row.file_path.endswith(f"/{wind_row.source_file}")
