import random

import pytest

from stationlake.llm import queries
from stationlake.llm.mixing import (
    apply_mix,
    cyclic_weights,
    named_weights,
    plan_mix,
    round_probabilities,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_texts, words_of
from tests.support import assert_same_rows, collect_sorted_rows


def assert_source_sizes_near_target(plan):
    plan = plan.toPandas()
    for _, source_rows in plan.groupby("source", dropna=False):
        sampled_size = (source_rows["size"] * source_rows.copies).sum()
        assert abs(sampled_size - source_rows.target.max()) < max(
            source_rows["size"].max(), 1
        )


def test_query_upsamples_word_count_by_50_percent(spark, sample_tables):
    mix = queries.source_mix(spark, sample_tables)
    sizes = {
        doc_id: len(words_of(text))
        for doc_id, text in read_texts(sample_tables).items()
    }
    assert_same_rows(mix.select("doc_id", "size"), sizes.items())
    targets = dict(collect_sorted_rows(mix.select("source", "target")))
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert mix.where(
        "taken NOT IN (0, size, 2 * size) OR target > 2 * source_size"
    ).isEmpty()
    assert_source_sizes_near_target(mix)


def test_redistributes_excess_from_capped_sources(spark):
    """With a 300-word budget, B is capped first; the null source only after getting B's excess."""
    sizes = {"B": 10, "a": 70, "é": 65, None: 55}
    docs = documents(
        spark, [(i, "w " * n, source) for i, (source, n) in enumerate(sizes.items())]
    )
    plan = plan_mix(docs, cyclic_weights([3, 1, 2]), volume=1.5, max_repeats=2)
    expected = [("B", 20.0), ("a", 170 / 3), ("é", 340 / 3), (None, 110.0)]
    assert_same_rows(plan.select("source", "target"), expected)


def test_deep_tree_meets_targets_regardless_of_partitioning_and_row_order(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 30), rng.choice("aaaabcd")) for i in range(1200)]
    weight_fn = named_weights({"a": 1, "b": 2, "c": 1})
    plan, reordered_plan = (
        plan_mix(
            documents(spark, input_rows).repartition(n_partitions), weight_fn, fan_in=12
        )
        for input_rows, n_partitions in ((rows, 2), (rows[::-1], 7))
    )
    assert_source_sizes_near_target(plan)
    assert collect_sorted_rows(plan) == collect_sorted_rows(reordered_plan)
    assert plan.where("source = 'd' AND copies > 0").isEmpty()


def test_rounding_preserves_inclusion_probabilities_across_document_sizes(spark):
    entries = spark.range(24_000).selectExpr(
        "id AS doc_id",
        "id DIV 12 AS stratum",
        "12 AS n_docs",
        "array(1L, 9L, 80L)[int(id % 3)] AS size",
        "array(0.2D, 0.7D)[int(id % 2)] AS chance",
    )
    sampled = entries.join(round_probabilities(entries, seed=3, fan_in=4), "doc_id")
    counts = sampled.groupBy("size", "chance").count().collect()
    assert len(counts) == 6
    for _, probability, count in counts:
        assert count / 4000 == pytest.approx(probability, abs=0.025)


def test_edge_case_rows_have_expected_sizes_and_are_replicated_unchanged(spark):
    rows = [(i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, "a b", "x"), (50, "a b", "x"), (None, "a", "x"), (51, "", "blank")]
    docs = documents(spark, [*rows, (52, "w " * 200_000, None)])
    plan = plan_mix(docs, named_weights({}, default=1), volume=9, max_repeats=2)
    expected = [(i, len(words_of(text)), 2) for i, text in enumerate(EDGE_CASE_TEXTS)]
    expected += [(50, 4, 2), (51, 0, 0), (52, 200_000, 2)]
    assert_same_rows(plan.select("doc_id", "size", "copies"), expected)
    assert_same_rows(
        apply_mix(docs, plan), collect_sorted_rows(docs.where("doc_id != 51")) * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), cyclic_weights([1])).collect() == []
