"""Vectorized word splitting and dictionary encoding, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stationlake.llm.support.batches import (
    concat_ranges,
    to_string_array,
    segment_sums,
    to_utf8_buffers,
)

_SPACE = ord(" ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace, with A-Z lowercased.

    ``data`` stores each word followed by one space. ``byte_offsets`` holds the word boundaries
    in ``data``, and ``text_offsets`` holds the text boundaries as word indices.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = to_utf8_buffers(texts)
        data = np.insert(data, offsets[1:], _SPACE)
        is_space = (data == _SPACE) | (data - np.uint8(9) < 5)
        is_word_end = is_space & ~np.roll(is_space, 1)
        text_offsets = np.searchsorted(
            np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
        )
        data[is_word_end] = _SPACE
        data = data[is_word_end | ~is_space]
        data |= (data - np.uint8(ord("A")) < 26) * np.uint8(0x20)
        return cls(
            data,
            np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1]),
            text_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.text_offsets)

    def normal_texts(self) -> list[np.ndarray]:
        """Return the normalized bytes of each text."""
        return np.split(self.data, self.byte_offsets[self.text_offsets[1:-1]])

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their ids with the batch's vocabulary."""
        encoded = to_string_array(self.data, self.byte_offsets).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        word_ids, vocabulary = self.numbered()
        data, offsets = to_utf8_buffers(vocabulary)
        byte_positions = concat_ranges(
            np.zeros(len(vocabulary), np.int64), np.diff(offsets)
        )
        return segment_sums(mix64(byte_positions << 8 | data), offsets, np.uint64)[
            word_ids
        ]
