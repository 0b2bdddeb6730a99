"""Build shingle (word n-gram) sets for a batch of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from stationlake.llm.support.batches import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from stationlake.llm.support.words import Words, mix64

# Multiplier that makes the shingle hash sensitive to word order. Any large odd number works.
_ORDER_FACTOR = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class SortedSets:
    """Integer sets stored in one flat array, each sorted in ascending order."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> SortedSets:
        """Deduplicate each segment of ``values``. Sorts the input segments in place."""
        offsets = lengths_to_offsets(lengths)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_first = values != np.roll(values, 1)
        is_first[offsets[:-1][lengths > 0]] = True
        return cls(values[is_first], segment_sums(is_first, offsets))

    @property
    def starts(self) -> np.ndarray:
        return lengths_to_offsets(self.sizes)[:-1]

    def take(self, indices: np.ndarray) -> SortedSets:
        sizes = self.sizes[indices]
        return SortedSets(
            self.values[concat_ranges(self.starts[indices], sizes)], sizes
        )


def _shingles(
    symbols: np.ndarray,
    counts: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each sliding window of a text's symbols to one value, zero-padding short texts."""
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    symbols = np.insert(symbols, np.repeat(np.cumsum(counts), padding), 0)
    shingles = symbols
    for step in range(1, width):
        shingles = combine(shingles[:-1], symbols[step:])
    n_windows = np.maximum(counts + padding - width + 1, 0)
    return (
        shingles[concat_ranges(lengths_to_offsets(counts + padding)[:-1], n_windows)],
        n_windows,
    )


def hashed_shingles(words: Words, width: int) -> SortedSets:
    """Return each text's shingles as 64-bit hashes that are stable across batches."""
    hashes, lengths = _shingles(
        words.hashes(),
        words.counts,
        width,
        lambda acc, word_hash: acc * _ORDER_FACTOR + word_hash,
    )
    return SortedSets.of(mix64(hashes), lengths)


def exact_shingles(words: Words, width: int) -> SortedSets:
    """Return each text's shingles as collision-free ids that are valid only within this batch."""
    word_ids, vocabulary = words.numbered()

    def encode_pairs(prefix_ids: np.ndarray, next_word_ids: np.ndarray) -> np.ndarray:
        pairs = pa.array(prefix_ids * (len(vocabulary) + 1) + next_word_ids)
        return pairs.dictionary_encode().indices.to_numpy().astype(np.int64)

    return SortedSets.of(
        *_shingles(word_ids.astype(np.int64) + 1, words.counts, width, encode_pairs)
    )
