"""Tokenize texts in batches of similar byte size, splitting only at guaranteed token boundaries.

The texts in an Arrow batch are treated as one byte stream and split into evenly sized batches, so
one huge text uses no more memory than many small ones. Each batch is then split into words and
deduplicated, so the tokenizer encodes each distinct word once. In prose, distinct words are a
small fraction of the total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from stationlake.llm.support.batches import (
    split_batches,
    to_string_array,
    to_utf8_buffers,
)
from stationlake.llm.tokens.vocabularies import Vocabulary
from stationlake.scaling.parallelism import repartition_if_small

BATCH_BYTES = 8 << 20

# Bytes per tokenizer call, kept small because the results are memory-heavy Python objects.
_ENCODE_CALL_BYTES = 128 << 10


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that follow a visible character, detected by its UTF-8 lead byte.

    Lead bytes C2 and E1 to E3 are skipped because some of their characters are whitespace.
    """
    follows_visible = np.zeros(len(data), bool)
    for length, min_lead, max_lead in (
        (1, 0x21, 0x7E),
        (2, 0xC3, 0xDF),
        (3, 0xE0, 0xE0),
        (3, 0xE4, 0xED),
    ):
        follows_visible[length:] |= (
            data[:-length] - np.uint8(min_lead) <= max_lead - min_lead
        )
    return follows_visible & (data == ord(" "))


class TextEncoder:
    """A tokenizer that is loaded once and reused for the duration of a task."""

    def __init__(self, vocabulary: Vocabulary, batch_bytes: int = BATCH_BYTES) -> None:
        self._vocabulary = vocabulary
        self._batch_bytes = batch_bytes
        self._encode = vocabulary.encoder()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        lengths = np.zeros(len(texts), np.int64)
        for batch_lengths, _, _ in self._encoded_batches(texts):
            lengths += batch_lengths
        return lengths

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids = [np.zeros(0, np.int32)]
        lengths = np.zeros(len(texts), np.int64)
        for batch_lengths, ids_by_word, word_indices in self._encoded_batches(texts):
            ids.append(ids_by_word.take(word_indices).flatten().to_numpy())
            lengths += batch_lengths
        return np.concatenate(ids), lengths

    def _encoded_batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.Array, pa.Array]]:
        """Yield each batch's token counts per text, token ids per distinct word, and word indices."""
        texts = texts.fill_null("").cast(pa.large_string())
        if self._vocabulary.prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, self._vocabulary.prefix)
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, offsets = to_utf8_buffers(texts)
        for word_offsets in self._batches(data, offsets):
            words = to_string_array(data, word_offsets).dictionary_encode()
            word_batches = split_batches(
                [pa.record_batch({"word": words.dictionary})],
                "word",
                _ENCODE_CALL_BYTES,
            )
            ids_by_word = pa.concat_arrays(
                [self._encode(batch["word"]) for batch in word_batches]
            )
            token_offsets = np.zeros(len(word_offsets), np.int64)
            np.cumsum(
                ids_by_word.value_lengths().take(words.indices), out=token_offsets[1:]
            )
            text_boundaries = np.searchsorted(
                word_offsets, offsets.clip(word_offsets[0], word_offsets[-1])
            )
            yield np.diff(token_offsets[text_boundaries]), ids_by_word, words.indices

    def _batches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each batch's word offsets. A batch grows only if it has no safe split point."""
        n_batches = len(data) // self._batch_bytes + 1
        target_bytes = len(data) // n_batches + self._batch_bytes // 64 + 1
        start, window_bytes = 0, target_bytes
        while start < len(data):
            end = min(start + window_bytes, len(data))
            is_split_point = np.zeros(end - start + 1, bool)
            if self._vocabulary.splits_at_spaces:
                is_split_point[:-1] = _find_safe_split_points(data[start:end])
            text_ends = offsets[(start < offsets) & (offsets <= end)] - start
            # Keep a text's trailing space with the preceding word.
            is_split_point[text_ends - 1] = False
            is_split_point[text_ends] = is_split_point[0] = True
            word_offsets = np.flatnonzero(is_split_point) + start
            if len(word_offsets) > 1:
                yield word_offsets
                start = word_offsets[-1]
                window_bytes = target_bytes
            else:
                window_bytes *= 2


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return the ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` of each row, without a shuffle.

    Counts cover the full text and exclude BOS and EOS tokens. Special token strings within a text
    get the tokenizer library's default handling. Null texts are treated as empty. Each input row
    produces one output row, even if its id is null or duplicated. Other columns are ignored.
    """

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or TextEncoder(vocabulary, batch_bytes)
            yield pa.array(encoder.lengths(texts))

    texts_df = repartition_if_small(docs.select("doc_id", "text"), docs, "doc_id")
    return texts_df.select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        count_tokens_udf("text").alias("n_tokens"),
    )
