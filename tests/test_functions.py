"""Tests for scalar expressions on hand-picked values. The malformed text is synthetic."""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlake.functions import cells, labels, numbers, paths, times
from stationlake.functions.sql import text_literal, time_literal, union_all
from tests.made_up_network import BAD_NUMBERS, BAD_TIMES
from tests.support import NOW, collect_sorted_rows


def evaluate_expression(
    spark, expression: str, values, data_type: str = "string"
) -> list:
    """Evaluate a SQL expression for each value, passed in as column ``x``."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"at int, x {data_type}"
    ).coalesce(1)
    return [result for _, result in sorted(df.selectExpr("at", expression).collect())]


def assert_expression_results(
    spark, expression: str, expected: dict, data_type: str = "string"
) -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected, data_type)))
        == expected
    )


def test_split_cells_respects_csv_quoting(spark):
    expected = {
        "": [None],
        'a,,""," b "': ["a", None, None, " b "],
        '"a,b","say ""hi""",c': ["a,b", 'say "hi"', "c"],
        'a,"never, closed': ["a", "never, closed"],
        '"""",': ['"', None],
        '5",x': ['5"', "x"],
    }
    assert_expression_results(spark, cells.split_cells_to_width("x"), expected)
    assert_expression_results(
        spark,
        cells.cell_count("x"),
        {line: len(fields) for line, fields in expected.items()},
    )
    assert_expression_results(
        spark,
        cells.split_cells_to_width("x", "2"),
        {"a": ["a", None], "a,b,c": ["a", "b"]},
    )


def test_split_cells_handles_very_long_lines(spark):
    line = '"x""y",' * 100_000 + '"' + "z," * 100_000
    assert evaluate_expression(spark, f"size({cells.split_cells('x')})", [line]) == [
        100_001
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"é', max_size=5), min_size=1), min_size=30, max_size=40
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate_expression(
            spark, cells.split_cells("x"), buffer.getvalue().splitlines()
        )
        == rows
    )


def test_number_parsing_is_strict(spark):
    accepted = {
        "-.5": -0.5,
        "1e-05": 1e-5,
        " +7\t": 7.0,
        "5.": 5.0,
        "0" * 400 + "1": 1.0,
    }
    rejected = [
        "NAN",
        "INF",
        "1d",
        "1,5",
        "0x1p3",
        "1e999",
        "9" * 400,
        "",
        ".",
        "-",
        "1\x00",
        None,
    ]
    assert_expression_results(
        spark, numbers.to_number("x"), accepted | dict.fromkeys(rejected)
    )


def test_repairs_malformed_numbers(spark):
    expected = {"1,5": 1.5, "12-": 0, "12-5": 5, "1.5-": 1, "-5": -5, "1e-05": 1e-5}
    assert_expression_results(
        spark, numbers.repair_number("x"), expected | {"1,234.5": None, "abc": None}
    )


def test_to_exact_int_rejects_fractions_and_overflow(spark):
    expected = {2024.0: 2024, 1.5: None, -(2.0**31): -(2**31), 2.0**31: None}
    assert_expression_results(spark, numbers.to_exact_int("x"), expected, "double")


def test_numeric_fast_path_matches_per_cell_parsing(spark):
    lines = [
        f'"2024-01-01 00:00:00",1,{cell},"NAN",-2.5'
        for cell in [*BAD_NUMBERS, "9" * 400]
    ]
    expected = evaluate_expression(
        spark, numbers.to_numbers(cells.split_cells_to_width("x", "6")), lines
    )
    assert (
        evaluate_expression(spark, numbers.numbers_at("x", "sequence(0, 5)"), lines)
        == expected
    )
    strings_expr = numbers.number_texts_at("x", "sequence(0, 5)")
    assert (
        evaluate_expression(spark, numbers.to_numbers(strings_expr), lines) == expected
    )


def test_timestamp_parsing_is_strict(spark):
    ts = datetime(2018, 11, 4, 0, 30)
    accepted = {
        " 2018-11-04 00:30:00\t": ts,
        "2018-11-04T00:30:00.25": ts + timedelta(seconds=0.25),
    }
    expected = accepted | dict.fromkeys(BAD_TIMES)
    assert_expression_results(spark, times.to_time("x"), expected)
    for template in ("{}", "{},1", '"{}",1', '"{}"', '"{}'):
        assert_expression_results(
            spark,
            times.line_time("x"),
            {template.format(k): v for k, v in expected.items()},
        )
    assert_expression_results(
        spark, times.line_time("x"), {f'"{ts},1': None, f"1,{ts}": None}
    )


def test_timestamps_are_unaffected_by_session_time_zone_dst_gap(spark):
    ts = datetime(2018, 11, 4, 0, 37)
    assert_expression_results(
        spark, times.hour_start("x"), {ts: datetime(2018, 11, 4)}, "timestamp_ntz"
    )
    label = "11-04 00:37 to 11-04 00:37"
    assert_expression_results(
        spark, labels.range_label("x", "x"), {ts: label}, "timestamp_ntz"
    )


def test_local_time_applies_dst(spark):
    expected = {datetime(2018, 1, 15, 12): 10, datetime(2024, 1, 15, 12): 9}
    assert_expression_results(
        spark, f"hour({times.local_time('x')})", expected, "timestamp_ntz"
    )


def test_freshness_status_and_age_label_at_boundaries(spark):
    labels_by_age_minutes = {
        -60.5: "green (-60min)",
        0: "green (0min)",
        59.9: "green (59min)",
        60: "yellow (1.0h)",
        135: "yellow (2.3h)",
        24 * 60: "yellow (24.0h)",
        30 * 60: "yellow (1.3d)",
        72 * 60: "yellow (3.0d)",
        72 * 60 + 0.1: "red (3.0d)",
    }
    expected = {
        NOW - timedelta(minutes=age): label
        for age, label in labels_by_age_minutes.items()
    }
    now = time_literal(NOW)
    expression = f"concat({labels.freshness_status('x', now)}, ' ', {labels.age_label('x', now)})"
    assert_expression_results(
        spark, expression, expected | {None: "red (no data)"}, "timestamp_ntz"
    )


def test_extracts_type_year_and_station_from_archive_paths(spark):
    types = {
        "x_amb.dat": "MD",
        "X_RAD_01.DAT": "SD",
        "X_25.DAT": "WD",
        "X.DAT": "INDEFINIDO",
    }
    assert_expression_results(spark, paths.archive_type("upper(x)"), types)
    years = {
        "a/2019/X_2020_1.dat": 2019,
        "a/2999/2001/X_2020_1.dat": 2020,
        "X9805.dat": 1998,
        "X2019.dat": 2020,
        "X2501.dat": 1925,
        "X_SD.DAT": 1900,
    }
    assert_expression_results(spark, paths.archive_year("x", 2024), years)
    stations = {
        "coleta/aaa/coleta/b/x.dat": "aaa",
        "my_coleta/aaa/x.dat": "desconhecido",
    }
    assert_expression_results(spark, paths.archive_station("x"), stations)


def test_stored_paths_prevent_traversal_and_round_trip(spark):
    original_paths = [
        "raw/../../x",
        "raw/_a/.b",
        "raw/a:b",
        "q/" + "2024-01-01_" * 60,
        "raw/ab/AB_SD.DAT",
    ]
    stored_paths = evaluate_expression(spark, paths.to_stored_path("x"), original_paths)
    assert stored_paths[-1] == original_paths[-1]
    assert all(
        segment[0] not in "._" and len(segment) <= 255
        for p in stored_paths
        for segment in p.split("/")
    )
    assert (
        evaluate_expression(spark, paths.from_stored_path("x"), stored_paths)
        == original_paths
    )


def test_text_literal_escapes_special_characters(spark):
    text = 'it\'s \\ ${env:HOME} "é"'
    assert evaluate_expression(spark, text_literal(text), [None]) == [text]


def test_union_all_matches_columns_by_name(spark):
    union_df = union_all([spark.sql("SELECT 1 a, 2 b"), spark.sql("SELECT 3 b")] * 2)
    assert collect_sorted_rows(union_df) == [(None, 3), (None, 3), (1, 2), (1, 2)]
    with pytest.raises(ValueError, match="no table"):
        union_all([])
