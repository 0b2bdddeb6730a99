import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stationlake.llm import queries
from stationlake.llm.jaccard import allocation, join, screening, verification
from stationlake.llm.jaccard.segments import SizeBands
from stationlake.llm.support.components import connected_components
from stationlake.scaling.parallelism import estimate_size_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows


def brute_force_jaccard_clusters(texts, width, threshold):
    shingle_sets = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    cutoff = Fraction(str(threshold))
    component_ids, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) * cutoff.denominator >= cutoff.numerator * len(
            left | right
        ):
            n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids, n_links)
    )


def generate_near_duplicates(rng, n_clusters, cluster_size, lengths):
    """Generate edited, truncated and extended variants, so many pairs fall near a threshold."""
    texts = []
    for _ in range(n_clusters):
        base_words = generate_text(rng, rng.choice(lengths)).split()
        for _ in range(cluster_size):
            words = base_words[: len(base_words) - rng.randint(0, len(base_words) // 5)]
            for _ in range(rng.randint(0, 1 + len(words) // 60)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 1)] = [f"edit{rng.randint(0, 3)}"]
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


def test_query_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(spark, sample_tables, queries.similar_documents)


@pytest.mark.parametrize("count_links", [True, False])
def test_finds_all_links_across_shards_and_in_large_clusters(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(join, "BUCKET_SIGNATURES", 5000)
    rng = random.Random(1)
    texts = generate_near_duplicates(
        rng, 40, 6, range(1, 150)
    ) + generate_near_duplicates(rng, 1, 350, [90])
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A  B",
        "b a",
        "a a a a a a",
        "a a a a a a a",
    ]
    texts += generate_near_duplicates(rng, 1, 2, [4000])
    docs = documents(spark, enumerate(texts))
    actual = join.link_similar_documents(
        docs, count_links=count_links, shard_shingles=8000
    )
    assert_same_rows(
        actual,
        [row[: 3 + count_links] for row in brute_force_jaccard_clusters(texts, 5, 0.8)],
    )


def test_joins_texts_with_too_few_nonempty_segments_alongside_large_cluster(spark):
    rng = random.Random(2)
    texts = generate_near_duplicates(rng, 1, 60, [90]) + [
        generate_text(rng, 20) for _ in range(60)
    ]
    docs = documents(spark, enumerate(texts))
    actual = join.link_similar_documents(docs, threshold=0.4, shard_shingles=8000)
    assert_same_rows(actual, brute_force_jaccard_clusters(texts, 5, 0.4))


@pytest.mark.parametrize("n_outsiders", [0, 25])
def test_dense_cluster_is_not_verified_in_every_shard_pair(
    spark, monkeypatch, n_outsiders
):
    prefix = generate_text(random.Random(1), 300)
    verified_counts = []
    original_verify = join._verify

    def verify_spy(tiles, **options):
        verified_counts.append(tiles.count())
        return original_verify(tiles, **options)

    monkeypatch.setattr(join, "_verify", verify_spy)
    texts = [f"{prefix} {i}" for i in range(2000)]
    # These are candidates for the whole cluster, but fall just below the similarity threshold.
    texts += [
        " ".join([prefix, *(f"{i}.{j}" for j in range(75))]) for i in range(n_outsiders)
    ]
    docs = documents(spark, enumerate(texts))
    actual = join.link_similar_documents(docs, count_links=False, shard_shingles=20_000)
    expected_sizes = [(0, 2000), *((i, 1) for i in range(2000, len(texts)))]
    assert_same_rows(actual.groupBy("component_id").count(), expected_sizes)
    assert sum(verified_counts) < 6 * 2000


@pytest.mark.parametrize(
    "width, threshold", [(1, 0.3), (1, 0.8), (2, 0.5), (4, 0.85), (3, 1)]
)
def test_probes_find_all_links_at_any_threshold(width, threshold):
    texts = generate_near_duplicates(random.Random(width), 30, 10, range(1, 120))
    ids, ones = range(len(texts)), [1] * len(texts)
    shard = pa.table({"doc_id": ids, "shard": ones, "group_size": ones, "text": texts})
    bands = SizeBands(threshold)
    signature_counts = allocation.reply(
        allocation.tally(shard, bands, width, n_buckets=1)
    )
    entries = allocation.allocate(shard, signature_counts, bands, width)
    tile = entries.append_column("low", [ones]).append_column("high", [ones])
    links = verification.verify(tile, bands, width)
    expected = [
        (i, component_id, n)
        for i, _, component_id, n in brute_force_jaccard_clusters(
            texts, width, threshold
        )
        if n
    ]
    assert_same_rows(links, expected)


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_screening_counts_all_shared_signatures_and_never_prunes_linked_texts(
    batch_rows,
):
    texts = generate_near_duplicates(random.Random(3), 60, 3, range(1, 200))
    docs = pa.table(
        {"doc_id": range(len(texts)), "version": range(len(texts)), "text": texts}
    )
    profiles = pa.Table.from_batches(
        screening.profile(docs.to_batches(batch_rows), SizeBands(0.8), 5)
    )
    bucketed = pa.Table.from_batches(
        screening.scatter(profiles.to_batches(), n_buckets=1)
    )
    shared = screening.count_shared(
        screening.find_shared(bucketed, n_buckets=1)
    ).to_pydict()
    n_shared = Counter(dict(zip(shared["doc_id"], shared["n_shared"])))
    signature_counts = Counter(sum(profiles["signatures"].to_pylist(), []))
    for profile, (doc_id, _, _, n_links) in zip(
        profiles.to_pylist(), brute_force_jaccard_clusters(texts, 5, 0.8)
    ):
        assert n_shared[doc_id] == sum(
            signature_counts[sig] > 1 for sig in profile["signatures"]
        )
        assert n_shared[doc_id] > profile["spare"] or not n_links


def test_allocation_probes_cheap_segments_deeper_to_skip_expensive_ones():
    first_costs = np.array([900, 0, 2, 800])
    second_costs = np.array([0, 1, 0, 0])
    depths = allocation.choose_depths(
        first_costs, second_costs, np.array([4]), np.array([4])
    )
    assert depths.tolist() == [0, 2, 2, 0]


def test_threshold_is_inclusive_and_edge_case_ids_are_handled(spark):
    words = [f"w{i}" for i in range(100_000)]
    lengths = {7: 100_000, -2: 85_000, 9: 72_249}
    rows = [(doc_id, " ".join(words[:n])) for doc_id, n in lengths.items()]
    docs = documents(spark, [*rows, rows[2], (7, "shorter"), (None, rows[0][1])])
    actual = join.link_similar_documents(docs, width=1, threshold=0.85)
    assert_same_rows(
        actual, [(7, 100_000, -2, 1), (-2, 85_000, -2, 1), (9, 72_249, 9, 0)]
    )
    deduplicated = join.keep_one_per_component(docs, actual)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id"), [(-2,), (9,), (9,), (None,)])


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_has_no_links(spark, texts):
    actual = join.link_similar_documents(documents(spark, enumerate(texts)))
    assert_same_rows(actual, brute_force_jaccard_clusters(texts, 5, 0.8))


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, i) for i in range(1000, 2000)),
        (7000, 7000),
    ]
    actual = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert estimate_size_bytes(actual).bit_length() <= 256
    expected = [
        *((i, 0) for i in range(1, 100)),
        *((i, 1000) for i in [*range(1001, 2000), 5000]),
    ]
    assert_same_rows(actual, expected)
