"""Tests for how many times, and in how many tasks, the live pipeline scans logger lines."""

from __future__ import annotations

from datetime import datetime

import pytest
from stationlake.operators import fetches, headers
from tests.support import (
    assert_same_rows,
    make_logger_file_rows,
    table,
    make_weather_day_lines,
)

DAY_LINES = make_weather_day_lines(datetime(2024, 1, 30))
HEADER = "TIMESTAMP,a,b,c,d,e"
OPEN_COST_CONFIG_KEY = "spark.sql.files.openCostInBytes"


@pytest.fixture
def default_open_cost(spark):
    original_open_cost = spark.conf.get(OPEN_COST_CONFIG_KEY)
    spark.conf.unset(OPEN_COST_CONFIG_KEY)
    yield
    spark.conf.set(OPEN_COST_CONFIG_KEY, original_open_cost)


def test_header_and_last_lines_preserve_headers_and_file_lengths(spark):
    # Synthetic bad data: null and empty text, null keys, duplicate lines and a missing first line.
    duplicated_rows = make_logger_file_rows(
        1, "ab", [None, "", HEADER, *DAY_LINES, None]
    )
    rows = [
        *duplicated_rows,
        *duplicated_rows,
        *make_logger_file_rows(1, "cd", ["note"] * 9 + [HEADER]),
        *make_logger_file_rows(2, "ef", ["note"] * 10 + [HEADER]),
        *make_logger_file_rows(3, "gh", DAY_LINES)[1:],
        *[(4, None, "MD", None, None, line_no, HEADER) for line_no in (1, 20)],
        *[(5, "ij", None, "IJ_MD.DAT", None, line_no, HEADER) for line_no in (1, None)],
    ]
    lines_df = table(spark, "logger_lines", rows)
    subset_df = headers.get_header_and_last_lines(lines_df)
    files_df = lines_df.select("station", "file_name").distinct()
    assert_same_rows(
        headers.discover_headers(subset_df), headers.discover_headers(lines_df)
    )
    assert_same_rows(
        *(fetches.get_latest_fetches(files_df, df) for df in (subset_df, lines_df))
    )
    assert subset_df.filter("station = 'ab'").count() == headers.HEADER_SEARCH_LINES + 1
    assert headers.get_header_and_last_lines(lines_df.limit(0)).isEmpty()
