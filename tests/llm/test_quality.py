import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from stationlake.llm import queries
from stationlake.llm.quality.classifier import train_quality_model, score_quality
from stationlake.llm.quality.kernel_ridge import fit_kernel_model, isotonic_regression
from stationlake.llm.quality.statistics import text_statistics
from stationlake.scaling import joins, parallelism
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_mixed_quality_texts(n_docs):
    """Generate synthetic (doc_id, text) rows, deliberately corrupting every third text."""
    rng = random.Random(1)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "## "),
        lambda text: text[:8] * 40,
    ]
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(n_docs)]
    return [
        (i, text if i % 3 else rng.choice(corruptions)(text))
        for i, text in enumerate(texts)
    ]


def train_and_score(docs, labels):
    model = train_quality_model(
        docs, docs.sparkSession.createDataFrame(labels, LABEL_SCHEMA)
    )
    return score_quality(docs, model)


def test_query_is_accurate_on_held_out_labels(spark, sample_tables):
    scores = queries.quality_scores(spark, sample_tables)
    labels = queries.read_corpus_table(spark, sample_tables, "labels")
    scored = scores.join(labels, "doc_id", "left").toPandas()
    assert scored.held_out.tolist() == [
        crc32(str(i).encode()) % 5 == 0 for i in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    held_out = scored[scored.held_out].dropna()
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark):
    docs = documents(spark, generate_mixed_quality_texts(150))
    true_labels = [(i, int(i % 3 > 0)) for i in range(150)]
    flipped_labels = [
        (i, label ^ (crc32(str(i).encode()) % 5 == 0)) for i, label in true_labels
    ]
    baseline_scores, flipped_scores = (
        score_quality(
            docs,
            queries.train_production_quality_model(
                docs, spark.createDataFrame(labels, LABEL_SCHEMA)
            ),
        )
        for labels in (true_labels, flipped_labels)
    )
    assert_same_rows(baseline_scores, flipped_scores)


def test_scoring_avoids_shuffle_and_supports_labels_too_large_to_broadcast(
    spark, monkeypatch
):
    docs = documents(spark, generate_mixed_quality_texts(150))
    labels = [(i, int(i % 3 > 0)) for i in range(90)]
    expected = collect_sorted_rows(train_and_score(docs, labels))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(parallelism, "SMALL_BYTES_PER_CORE", 0)
    actual = train_and_score(docs, labels)
    assert "Exchange" not in actual._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(actual, expected)


def test_distributed_fit_matches_ridge_solution_and_learns_circular_boundary(spark):
    points = np.random.default_rng(1).normal(size=(1500, 2))
    labels = (np.hypot(*points.T) < 1.1).astype(float)
    rows = list(zip(points.tolist(), labels.tolist()))
    train_df, test_df = (
        spark.createDataFrame(split, "features array<double>, label double")
        for split in (rows[:1000], rows[1000:])
    )
    model = fit_kernel_model(train_df.repartition(5), n_waves=64, penalty=0.1)
    design = model.waves(pa.array(points[:1000].tolist()))
    penalties = np.diag([0] + [0.1] * 64)
    expected_weights = np.linalg.solve(
        design.T @ design + penalties, design.T @ labels[:1000]
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    scored = np.array(
        collect_sorted_rows(test_df.select(model.probability("features"), "label"))
    )
    assert ((scored[:, 0] - scored[:, 1]) ** 2).mean() < 0.02


def test_isotonic_regression_pools_decreasing_means_by_weight():
    curve = isotonic_regression(np.array([0, 3, 0, 1, 2]), np.array([2, 3, 1, 2, 2]))
    assert curve == pytest.approx([0, 2 / 3, 2 / 3, 2 / 3, 1])


def test_text_statistics_are_independent_of_batching():
    batch_stats = text_statistics(pa.array(EDGE_CASE_TEXTS))
    for i, text in enumerate(EDGE_CASE_TEXTS):
        for name, values in text_statistics(pa.array([text], pa.string())).items():
            assert np.isfinite(values[0]) and values[0] == pytest.approx(
                batch_stats[name][i]
            )


def test_scores_all_edge_case_rows_and_tolerates_invalid_labels(spark):
    rows = generate_mixed_quality_texts(300) + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    rows += [rows[1], (900, generate_text(random.Random(2), 100_000))]
    labels = [(i, int(i % 3 > 0)) for i in range(200)] + [
        (1, 1),
        (2, None),
        (4, 7),
        (None, 0),
    ]
    scores = collect_sorted_rows(train_and_score(documents(spark, rows), labels))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score > 0.5) == (i % 3 > 0) for i, score in scores if i in range(200, 300)
    )


@pytest.mark.parametrize(
    "texts, labels, scores",
    [
        ([], [(0, 1)], []),
        (["a", None], [], [0.5, 0.5]),
        (["a b", "c"], [(0, 1)], [1.0, 1.0]),
    ],
)
def test_handles_empty_inputs_and_single_label(spark, texts, labels, scores):
    actual = train_and_score(documents(spark, enumerate(texts)), labels)
    assert_same_rows(actual, enumerate(scores))
