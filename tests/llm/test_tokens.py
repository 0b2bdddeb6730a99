import os
import random
from functools import cache
from itertools import accumulate, groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stationlake.llm import queries
from stationlake.llm.tokens.bin_completion import best_fit, pack_lengths
from stationlake.llm.tokens.encoding import TextEncoder, count_tokens
from stationlake.llm.tokens.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
)
from stationlake.llm.tokens.vocabularies import load_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, read_texts
from tests.support import assert_same_rows, collect_sorted_rows

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"    \n\t\r\x1c\x85\xa0 　▁́aZ9é日ж😀.'",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
]


@cache
def whole_text_encoder(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == PIECES:
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def cutting_encoder(name):
    vocabulary = load_vocabulary(name)
    assert vocabulary.splits_at_spaces
    return TextEncoder(vocabulary, batch_bytes=20)


@pytest.mark.parametrize("name", [PIECES, BYTES, WORDS])
@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=6
    )
)
def test_splitting_texts_preserves_tokenization(name, texts):
    ids, lengths = cutting_encoder(name).ids(pa.array(texts, pa.string()))
    expected = list(map(whole_text_encoder(name), texts))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_encoding_matches_reference_tokenizer_for_all_plain_word_characters():
    text = "".join(
        f" a{char}b {char}{char}1 .{char} {char}'s" for char in map(chr, range(0x540))
    )
    ids, _ = TextEncoder(load_vocabulary(BYTES)).ids(pa.array([text]))
    assert ids.tolist() == whole_text_encoder(BYTES)(text)


def test_query_token_counts_match_reference_tokenizer(spark, sample_tables):
    reference_counts = [
        (doc_id, len(text.encode()), len(whole_text_encoder(PIECES)(text)))
        for doc_id, text in read_texts(sample_tables).items()
    ]
    expected = [(*row, row[-1] > 4096) for row in reference_counts]
    assert_same_rows(queries.token_counts(spark, sample_tables), expected)


def test_counts_all_tokens_in_edge_case_and_very_long_texts(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "a"), (1, "x" * 30_000)]
    rows.append((1, generate_text(random.Random(1), 50_000)))
    actual = count_tokens(
        documents(spark, rows), load_vocabulary(PIECES), batch_bytes=10_000
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (i, len(text.encode()), len(whole_text_encoder(PIECES)(text)))
        for i, text in texts
    ]
    assert_same_rows(actual, expected)


def compute_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = {tuple(sorted([*loads, first]))} | {
        tuple(sorted([*loads[:i], load + first, *loads[i + 1 :]]))
        for i, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(compute_min_bins(rest, capacity, placement) for placement in placements)


def test_bin_packing_is_optimal_with_sufficient_step_budget():
    rng, n_improved = random.Random(1), 0
    for _ in range(400):
        lengths = [
            rng.randint(*rng.choice([(5, 14)] * 5 + [(1, 30)])) for _ in range(9)
        ]
        bins = pack_lengths(lengths, 30, steps_per_item=10_000)
        assert sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= 30
        assert len(bins) == compute_min_bins(lengths, 30)
        n_improved += len(bins) < len(best_fit(lengths, 30))
    assert n_improved > 5


def count_contiguous_sequences(packed, capacity):
    placements = collect_sorted_rows(packed.select("sequence_id", "offset", "length"))
    for _, chunks in groupby(placements, key=lambda row: row[0]):
        _, offsets, lengths = zip(*chunks)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len({row[0] for row in placements})


def compute_expected_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*whole_text_encoder(BYTES)(text or ""), 2], "<u4")
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def test_query_packs_all_tokens_at_least_as_tightly_as_best_fit(spark, sample_tables):
    layout = queries.sequence_layout(spark, sample_tables)
    chunks = list(compute_expected_chunks(read_texts(sample_tables).items(), 1024))
    assert_same_rows(
        layout.drop("sequence_id", "offset"), [(*c[:4], crc32(c[4])) for c in chunks]
    )
    assert count_contiguous_sequences(layout, 1024) <= len(
        best_fit([c[3] for c in chunks], 1024)
    )


def test_edge_case_rows_round_trip_through_grouped_packing(spark):
    rng = random.Random(2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (3, "\n\n"),
        (20, " a" * 31),
        (21, " a" * 32),
    ]
    rows += [(i, generate_text(rng, rng.randint(1, 20))) for i in range(100, 400)]
    rows.append((22, generate_text(rng, 20_000)))
    chunks = tokenize_and_chunk(
        documents(spark, rows), load_vocabulary(BYTES), 32, end_id=2
    )
    packed = pack_pieces(
        chunks.selectExpr("*", "'extra' AS rank", "'old' AS offset"), 32, 100
    )
    expected = list(compute_expected_chunks(rows, 32))
    assert (
        count_contiguous_sequences(packed, 32)
        <= len(best_fit([c[3] for c in expected], 32)) + 4
    )
    joined = packed.drop("ids").join(assemble_sequences(packed), "sequence_id")
    ids_expr = "substring(ids, offset * 4 + 1, length * 4)"
    assert_same_rows(
        joined.selectExpr("doc_id", "piece", "start", "length", ids_expr), expected
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    vocabulary = load_vocabulary(PIECES)
    assert count_tokens(docs, vocabulary).collect() == []
    assert pack_pieces(tokenize_and_chunk(docs, vocabulary, 8, 2), 8).collect() == []
