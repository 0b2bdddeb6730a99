"""Tests for the scaling utilities and the queries' physical plans."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from stationlake.operators.fetches import deduplicate_lines
from stationlake.plans.index import named_queries
from stationlake.scaling import joins, ordering
from stationlake.session import new_scratch_path, get_shared_folder
from stationlake.sources.tables import read_table
from tests.made_up_network import aliases
from tests.support import assert_same_rows, make_logger_file_rows, table, write_table


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_broadcast_when_small_and_salted_when_large(spark, monkeypatch):
    facts_df = spark.sql("SELECT id, if(id % 3 = 0, 0, id % 50) AS key FROM range(300)")
    lookup_df = spark.sql("SELECT id AS key, repeat('x', 100) AS name FROM range(40)")
    expected_df = facts_df.join(lookup_df, "key", "left")
    broadcast_join_df = joins.Lookup(lookup_df).attach(
        facts_df, ["key"], "left", salt_by="id"
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4000)
    salted_join_df = joins.Lookup(lookup_df).attach(
        facts_df, ["key"], "left", salt_by="id"
    )
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    assert "Broadcast" not in get_physical_plan(
        salted_join_df
    ) and "salt" in get_physical_plan(salted_join_df)
    assert_same_rows(broadcast_join_df, expected_df)
    assert_same_rows(salted_join_df, expected_df)


def test_distributed_row_numbering_matches_window_rank(spark):
    df = spark.sql(
        "SELECT id, least(id % 7, 3) AS kind, md5(string(id)) AS v FROM range(40000)"
    )
    numbered_df = ordering.number_rows(df, ["v"], "n", group=["kind"]).select("id", "n")
    assert_same_rows(
        numbered_df, df.selectExpr("id", "rank() OVER (PARTITION BY kind ORDER BY v)")
    )


def test_consecutive_ranges_cover_input_positions_exactly(spark):
    df = spark.sql(
        "SELECT id % 2 kind, id DIV 2 AS at FROM range(2000) WHERE hash(id) % 5 != 0"
    )
    ranges_df = ordering.find_consecutive_ranges(df, ["kind"], "at")
    assert_same_rows(ranges_df.selectExpr("kind", "explode(sequence(first, last))"), df)
    assert ranges_df.count() < df.count() / 3


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(
    ("name", "scanned"),
    [
        (
            "station_status_board",
            ["snapshot_id station file_type written_at time_text"],
        ),
        ("solar_position", ["acronym ts"]),
        ("daily_irradiation", ["acronym ts glo_avg"]),
        ("approx_distinct_readings", ["station file_type line_text"]),
    ],
)
def test_scans_prune_unused_columns(spark, sample_tables, name, scanned):
    plan = get_physical_plan(named_queries()[name](spark, sample_tables))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert [" ".join(re.findall(r"(\w+)#", columns)) for columns in scans] == scanned


def test_prune_scan_pushes_down_filters_for_small_and_large_key_sets(
    spark, sample_tables, monkeypatch
):
    monkeypatch.setattr(joins, "LARGE_SCAN_BYTES", 0)
    lines_df = read_table(spark, sample_tables, "logger_lines")
    few_keys_df = spark.sql("SELECT id AS line_no FROM range(1, 4)")
    assert "PushedFilters: [In(line_no" in get_physical_plan(
        joins.prune_scan(lines_df, "line_no", few_keys_df)
    )
    many_keys_df = spark.sql("SELECT id AS line_no FROM range(100, 30000)")
    pruned_df = joins.prune_scan(lines_df, "line_no", many_keys_df)
    assert "PushedFilters: [Or(" in get_physical_plan(pruned_df)
    assert pruned_df.count() == lines_df.filter("line_no BETWEEN 100 AND 29999").count()


@pytest.mark.parametrize("day_limit, n_shuffles", [(100, 1), (3, 3)])
def test_deduplication_adds_shuffles_only_for_skewed_days(
    spark, monkeypatch, day_limit, n_shuffles
):
    monkeypatch.setattr(ordering, "CHUNK_ROWS", day_limit)
    stuck_clock_lines = [f'"2004-01-01 00:00:00",{value}' for value in (1, 2, 2, 3)]
    original_line = '"2024-01-01 00:10:00",5'
    updated_line = "2024-01-01T00:10:00,6"
    rows = make_logger_file_rows(
        1, "ab", [*stuck_clock_lines, original_line]
    ) + make_logger_file_rows(2, "ab", ["note", updated_line, stuck_clock_lines[0]])
    deduplicated_df = deduplicate_lines(table(spark, "logger_lines", rows))
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == n_shuffles
    expected = [(2, 2, updated_line, 2, 2), (2, 3, stuck_clock_lines[0], 5, 3)]
    assert_same_rows(deduplicated_df.drop("station", "file_type", "ts"), expected)
