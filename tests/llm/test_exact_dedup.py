import random
from collections import defaultdict
from hashlib import sha256

from stationlake.llm import queries
from stationlake.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    lowercase_ascii,
    generate_text,
)
from tests.support import assert_same_rows


def brute_force_dedup(rows):
    ids_by_text = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            ids_by_text[lowercase_ascii(text)].add(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text.encode()).digest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_query_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(spark, sample_tables, queries.exact_copies)


def test_distinguishes_texts_by_block_order_and_count(spark):
    texts = [
        "abcd" * n + suffix for n in range(6) for suffix in ("", "a", "ABCD", "wxyz")
    ]
    texts += ["wxyzabcd", "École", "école", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (3, texts[3]), (5, "a second text"), (None, "abcd")]
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows), block_bytes=4),
        brute_force_dedup(rows),
    )


def test_skewed_duplicates_split_across_tasks_form_one_group(spark):
    rows = [(i, "the same old text" if i % 3 else f"the same {i}") for i in range(3000)]
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows), block_bytes=9),
        brute_force_dedup(rows),
    )


def test_very_long_texts_are_compared_in_full(spark):
    long_text = generate_text(random.Random(1), 100_000)
    rows = list(enumerate([long_text + "a", long_text.upper() + "A", long_text + "b"]))
    actual = find_exact_duplicates(documents(spark, rows), block_bytes=100_000)
    assert_same_rows(actual, brute_force_dedup(rows))


def test_case_folding_can_be_disabled(spark):
    actual = find_exact_duplicates(
        documents(spark, enumerate(["a", "A"])), fold_case=False
    )
    assert [row.kept for row in actual.collect()] == [True, True]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
