"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stationlake.llm.support.batches import (
    to_list_array,
    lengths_to_parent_indices,
    split_batches,
    segment_sums,
    to_utf8_buffers,
)
from stationlake.llm.support.shingles import SortedSets
from stationlake.llm.support.words import Words

_MAX_BATCH_BYTES = 2 << 20
_SHORT_WORD_BYTES = 3

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,",
    "symbols": string.punctuation.encode().translate(None, b".,"),
    "beyond_ascii": bytes(range(128, 256)),
}


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_utf8_buffers(texts)
    counts = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    n_bytes = np.diff(offsets)
    freqs = counts / np.maximum(n_bytes, 1)[:, None]
    # The square root spreads out low frequencies, which is where texts differ most.
    class_features = {
        name: np.sqrt(freqs[:, [*byte_class]].sum(axis=1))
        for name, byte_class in _BYTE_CLASSES.items()
    }
    return class_features | {
        "byte_entropy": -(freqs * np.log(np.maximum(freqs, 1e-12))).sum(axis=1),
        "line_length": np.log1p(n_bytes / (counts[:, ord("\n")] + 1)),
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    n_words = np.maximum(words.counts, 1)
    lengths = np.diff(words.byte_offsets) - 1

    def mean(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.text_offsets, np.float64) / n_words

    word_ids = words.numbered()[0].astype(np.int64)
    doc_word_keys, term_counts = np.unique(
        lengths_to_parent_indices(words.counts) << 32 | word_ids, return_counts=True
    )
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, doc_word_keys >> 32, term_counts)
    next_ids = np.roll(word_ids, -1) + 1
    next_ids[words.text_offsets[1:][words.counts > 0] - 1] = 0
    return {
        "words": np.log1p(words.counts),
        "word_length": np.log1p(mean(lengths)),
        "word_length_variance": np.log1p(
            np.maximum(mean(lengths**2) - mean(lengths) ** 2, 0)
        ),
        "short_words": mean(lengths <= _SHORT_WORD_BYTES),
        "distinct_words": np.bincount(doc_word_keys >> 32, minlength=len(texts))
        / n_words,
        "top_word": np.sqrt(max_term_counts / n_words),
        "stuttered_words": np.sqrt(mean(next_ids == word_ids + 1)),
        "distinct_word_pairs": SortedSets.of(
            word_ids << 32 | next_ids, words.counts
        ).sizes
        / n_words,
    }


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return statistics keyed by name, with one finite value per text. Nulls count as empty."""
    return _byte_statistics(texts) | _word_statistics(texts)


def extract_features(text: str | Column) -> Column:
    """Return a feature vector of statistics computed over the full text."""

    @arrow_udf("array<float>")
    def compute_features(texts: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts})], "text", _MAX_BATCH_BYTES
        )
        matrix = np.vstack(
            [np.column_stack([*text_statistics(b["text"]).values()]) for b in batches]
        )
        offsets = np.arange(len(texts) + 1) * matrix.shape[1]
        return to_list_array(matrix.astype(np.float32).ravel(), offsets)

    return compute_features(text)
