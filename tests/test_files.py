"""Tests for readers and writers. The corrupt files are synthetic."""

from __future__ import annotations

import gzip
import json
from datetime import datetime

import pytest

from stationlake.schemas import WEATHER
from stationlake.session import session_setting
from stationlake.sinks.exports import export_table, read_export
from stationlake.sinks.versions import MonthlyTable, VersionedTable
from stationlake.sources.text_files import read_text_lines
from stationlake.storage import Location
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_sorted_rows,
    stop,
    table,
)


def test_line_numbers_are_preserved_in_small_files_and_across_splits(
    spark, tmp_path, tight_limits
):
    large_file_lines = [f"line {n}" if n % 7 else "" for n in range(3000)]
    folder = tmp_path / "a b+c%20"
    (folder / "é").mkdir(parents=True)
    (folder / "é" / "large.txt").write_bytes(
        "\r\n".join([*large_file_lines, ""]).encode()
    )
    (folder / "small.txt").write_bytes(b"one\r\n\ntw\xffo\rlast")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        lines_df = read_text_lines(spark, str(folder))
    small_file_lines = ["one", "", f"tw{chr(0xFFFD)}o", "last"]
    expected = [("é/large.txt", *line) for line in enumerate(large_file_lines, 1)]
    assert_same_rows(
        lines_df,
        expected + [("small.txt", *line) for line in enumerate(small_file_lines, 1)],
    )


def test_byte_order_mark_is_stripped_from_small_and_large_files(
    spark, tmp_path, tight_limits
):
    for name, n_rows in (("small", 1), ("large", 500)):
        (tmp_path / name).write_text(
            "acronym\n" + "AB\n" * n_rows, encoding="utf-8-sig"
        )
    headers_df = read_text_lines(spark, str(tmp_path)).filter("line_no = 1")
    assert collect_sorted_rows(headers_df) == [
        ("large", 1, "acronym"),
        ("small", 1, "acronym"),
    ]


def test_reads_only_requested_files(spark, tmp_path):
    for name in "abc":
        (tmp_path / name).write_text(name)
    lines_df = read_text_lines(
        spark, str(tmp_path), only=spark.sql("SELECT 'b' AS file_path")
    )
    assert collect_sorted_rows(lines_df) == [("b", 1, "b")]


def test_export_applies_options_and_rejects_invalid_input(spark, tmp_path):
    df = spark.sql("SELECT 'é' AS name, array(1, 2) AS items")
    assert export_table(df, f"{tmp_path}/csv", "csv", "gzip", "ISO-8859-1") == 1
    (part_file,) = (tmp_path / "csv").glob("part-*")
    assert (
        gzip.decompress(part_file.read_bytes()).decode("latin-1")
        == 'name,items\né,"[1,2]"\n'
    )
    export_table(df, f"{tmp_path}/parquet", "PARQUET", compression="zstd")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/parquet"), df)
    with pytest.raises(ValueError, match="Unknown format"):
        export_table(df, f"{tmp_path}/other", "xlsx")
    with pytest.raises(ValueError, match="no rows"):
        export_table(df.limit(0), f"{tmp_path}/other")
    assert not (tmp_path / "other").exists()


def test_csv_export_of_multiple_tables_round_trips(spark, tmp_path):
    strings = ["", None, " a,b ", '"q" \\', "#é\nx"]
    ts = datetime(2018, 11, 4, 0, 30, 0, 1)
    values = [0.1 + 0.2, float("inf"), float("-inf"), 5e-324, None]
    dfs = [
        spark.createDataFrame(
            [(text, ts) for text in strings], "name string, ts timestamp_ntz"
        ),
        spark.createDataFrame(
            [(value, "n") for value in values], "value double, name string"
        ),
    ]
    export_table(dfs, f"{tmp_path}/new/folder")
    expected_df = dfs[0].unionByName(dfs[1], allowMissingColumns=True)
    assert collect_sorted_rows(
        read_export(spark, f"{tmp_path}/new/folder", expected_df.schema)
    ) == collect_sorted_rows(expected_df)


def test_current_version_is_resolved_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    versioned_table = VersionedTable(spark, str(tmp_path))
    for number in range(20):
        versioned_table.publish(lambda _: None, number=number)
    monkeypatch.setattr(Location, "names", stop)
    assert versioned_table.facts() == {
        "number": 19
    } and versioned_table.next_path().endswith("v00000021")


def test_uncommitted_version_is_never_read(spark, tmp_path):
    def write_then_crash(path):
        spark.range(5).write.parquet(path)
        raise SimulatedCrash

    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.publish(spark.range(1).write.parquet)
    with pytest.raises(SimulatedCrash):
        versioned_table.publish(write_then_crash)
    assert versioned_table.read("id bigint").count() == 1
    versioned_table.publish(spark.range(2).write.parquet)
    assert versioned_table.read("id bigint").count() == 2


def test_monthly_table_overwrites_only_given_partitions(spark, tmp_path):
    def make_readings_df(*month_day_pairs):
        return table(
            spark,
            "weather_base",
            [("AB", datetime(2024, m, d)) for m, d in month_day_pairs],
        )

    monthly_table = MonthlyTable(spark, str(tmp_path), WEATHER.base_schema)
    monthly_table.publish(make_readings_df((1, 1), (2, 1), (3, 1)), "first")
    monthly_table.publish(
        make_readings_df((2, 2)), "second", {"2024-02-01", "2024-03-01"}
    )
    assert_same_rows(monthly_table.read(), make_readings_df((1, 1), (2, 2)))
    assert [path.name for path in tmp_path.glob("v00000002/month=*")] == [
        "month=2024-02-01"
    ]
