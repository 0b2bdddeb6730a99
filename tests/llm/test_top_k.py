import random

import pytest

from stationlake.llm import queries
from stationlake.llm.top_k import MAX_MAGNITUDE, quantize, top_k
from tests.llm.support import assert_matches_sql
from tests.support import assert_same_rows

SCHEMA = "score bigint, block array<bigint>"


def brute_force_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        scored = sorted(
            (
                -max(
                    -MAX_MAGNITUDE,
                    min(sum(a * b for a, b in zip(query, vector)), MAX_MAGNITUDE),
                ),
                vec_id,
            )
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return results


def test_query_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(spark, sample_tables, queries.nearest_vectors)


@pytest.mark.parametrize("spread", [1, 300, 400_000_000])
def test_ties_and_large_scores_are_exact_across_blocks(spark, spread):
    rng = random.Random(spread)
    rows = [(i, [rng.randint(-spread, spread) for _ in range(4)]) for i in range(150)]
    rows += [(i, rows[0][1]) for i in range(150, 230)]
    dfs = (
        spark.createDataFrame(input_rows, SCHEMA) for input_rows in (rows[::3], rows)
    )
    assert_same_rows(
        top_k(*dfs, k=7, block_vectors=50), brute_force_top_k(rows[::3], rows, 7)
    )


def test_handles_edge_case_vectors_and_fewer_candidates_than_k(spark):
    valid_rows = [(1, [1, 2]), (2, [0, 0]), (3, []), (4, [-5]), (5, [1, 1, 9])]
    ignored_rows = [(6, None), (7, [1, None]), (None, [1, 1]), (1, [1, 2]), (4, [3])]
    df = spark.createDataFrame(valid_rows + ignored_rows, SCHEMA)
    assert_same_rows(
        top_k(df, df, k=20, block_vectors=1),
        brute_force_top_k(valid_rows, valid_rows, 20),
    )


def test_large_magnitude_vectors_are_included_and_cancel_exactly(spark):
    large = 2**61
    vectors = [
        [1, 2],
        [-3, 1],
        [2**55 + 1, 0],
        [large, large - 1],
        [large, -large],
        [-large, -large],
    ]
    rows = list(enumerate(vectors))
    df = spark.createDataFrame(rows, SCHEMA)
    assert_same_rows(top_k(df, df, k=4), brute_force_top_k(rows, rows, 4))


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.01],
        [float("nan")],
        [float("-inf")],
        [None, 1.0],
        None,
        [],
        [-3e38],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    actual = [row[0] for row in df.selectExpr(quantize("v", 64)).collect()]
    assert actual == [[32, -1], None, None, None, None, [], [-(2**62)]]


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = spark.createDataFrame([(1, [1])], SCHEMA)
    assert (
        top_k(df, df.limit(0), 3).collect() == top_k(df.limit(0), df, 3).collect() == []
    )
