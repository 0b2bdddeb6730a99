"""Compare each named query with its reference SQL and check the physical plan of every step."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from stationlake.plans.index import named_queries, plain_sql
from tests.support import assert_same_rows, run_sql

QUERIES = {name: query for name, query in named_queries().items() if plain_sql(query)}


def assert_plan_scales(df) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def check_intermediate_plans(spark, monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch checkpoints and writes to check their plans, since materializing truncates lineage."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_writer_init = DataFrameWriter.__init__

    def checked_checkpoint(df):
        assert_plan_scales(df)
        return original_checkpoint(df)

    def checked_writer_init(writer, df):
        assert_plan_scales(df)
        original_writer_init(writer, df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checked_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "__init__", checked_writer_init)


def compare(spark, tables: str, name: str) -> None:
    result_df = QUERIES[name](spark, tables)
    expected = run_sql(tables, plain_sql(QUERIES[name]))
    assert result_df.columns == expected.column_names
    assert expected.num_rows > 0
    assert_plan_scales(result_df)
    assert_same_rows(result_df, expected)


@pytest.fixture(scope="class")
def comparisons(request, spark, tables):
    """Run the selected comparisons concurrently, since a single query leaves most cores idle."""
    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    )
    pool = ThreadPoolExecutor(4)
    with pytest.MonkeyPatch.context() as monkeypatch:
        check_intermediate_plans(spark, monkeypatch)
        yield {
            name: pool.submit(compare, spark, tables, name) for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


class TestAgainstSql:
    @pytest.mark.parametrize("name", QUERIES)
    def test_query_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()
