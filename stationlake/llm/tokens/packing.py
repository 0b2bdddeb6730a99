"""Pack documents into training sequences, splitting only those longer than a sequence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from stationlake.functions.sql import add_columns, named_columns
from stationlake.llm.support.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    split_batches,
    concat_ranges,
)
from stationlake.llm.support.documents import flatten_struct
from stationlake.llm.support.phases import materialize_with_metrics
from stationlake.llm.tokens.bin_completion import pack_lengths
from stationlake.llm.tokens.encoding import BATCH_BYTES, TextEncoder
from stationlake.llm.tokens.vocabularies import Vocabulary
from stationlake.scaling.ordering import number_rows
from stationlake.scaling.parallelism import repartition_if_small

CHUNKS_PER_GROUP = 8192
STEPS_PER_CHUNK = 1.0

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def _chunk_token_ids(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each document into chunks aligned to its end, so only the first chunk can be partial."""
    n_chunks = -(-doc_lengths // capacity)
    doc_index = lengths_to_parent_indices(n_chunks)
    chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    end = doc_lengths[doc_index] - (n_chunks[doc_index] - 1 - chunk_index) * capacity
    start = np.maximum(end - capacity, 0)
    ids = ids.astype("<u4")
    byte_offsets = (lengths_to_offsets(end - start) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
        }
    )


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into chunks of ``capacity`` tokens.

    Returns ``doc_id``, the zero-based chunk index ``piece``, ``start`` and ``length`` in tokens,
    and ``ids`` as little-endian 32-bit integers. Only a document's first chunk can be partial. A
    null or empty text produces only the EOS token. Each row is treated as a separate document,
    even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, "text", BATCH_BYTES):
            encoder = encoder or TextEncoder(vocabulary)
            ids, lengths = encoder.ids(batch["text"])
            ids_with_eos = np.insert(ids, np.cumsum(lengths), end_id)
            yield _chunk_token_ids(batch["doc_id"], ids_with_eos, lengths + 1, capacity)
        # The Python worker is reused in later stages and would otherwise retain these large buffers.
        pa.default_memory_pool().release_unused()

    texts_df = repartition_if_small(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), docs, "doc_id"
    )
    return texts_df.mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def _pack_group(group: pa.Table, capacity: int, steps_per_chunk: float) -> pa.Table:
    """Pack one group of chunks. Each sequence's id is the ``rank`` of its first chunk."""
    group = group.sort_by("rank")
    bins = pack_lengths(group["length"].to_pylist(), capacity, steps_per_chunk)
    lengths = np.concatenate(bins)
    counts = np.array(list(map(len, bins)))
    bin_starts = np.repeat(lengths_to_offsets(counts)[:-1], counts)
    token_offsets = lengths_to_offsets(lengths)
    # Rows are ranked by length, so the nth row maps to the nth shortest slot.
    slot_by_row = np.argsort(lengths, kind="stable")
    rank_by_slot = group["rank"].to_numpy()[np.argsort(slot_by_row)]
    return pa.table(
        {
            "whole": group["whole"],
            "sequence_id": rank_by_slot[bin_starts][slot_by_row],
            "offset": (token_offsets[:-1] - token_offsets[bin_starts])[slot_by_row],
        }
    )


def pack_pieces(
    chunks: DataFrame,
    capacity: int,
    chunks_per_group: int = CHUNKS_PER_GROUP,
    steps_per_chunk: float = STEPS_PER_CHUNK,
) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to each chunk from ``tokenize_and_chunk``.

    A full chunk forms its own sequence. Partial chunks are ranked by length and distributed
    round-robin into groups of about ``chunks_per_group``, so each group matches the corpus's
    length distribution and packs as tightly as the full corpus would. Bin completion searches each
    group with a budget of ``steps_per_chunk`` and never uses more sequences than best-fit decreasing.

    Input columns are preserved unless they share a name with a new column. Length ties are broken
    by ``doc_id`` and ``piece``, and duplicate rows each get their own slot. Empty input produces
    no rows.
    """
    nested_df, metrics = materialize_with_metrics(
        chunks.selectExpr("length", "struct(*) AS whole"),
        n_short=f"count_if(length < {capacity})",
    )
    ranked_df = number_rows(
        nested_df, ["length", "whole.doc_id", "whole.piece"], "rank"
    )
    schema = StructType([ranked_df.schema["whole"]])
    schema.add("sequence_id", LongType()).add("offset", LongType())

    def assign_sequences(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, steps_per_chunk)

    n_groups = metrics["n_short"] // chunks_per_group + 1
    partial_df = add_columns(
        ranked_df.filter(f"length < {capacity}"), hand=f"rank % {n_groups}"
    )
    full_df = ranked_df.filter(f"length >= {capacity}")
    packed_df = (
        partial_df.groupBy("hand")
        .applyInArrow(assign_sequences, schema)
        .unionByName(full_df.selectExpr("whole", "rank AS sequence_id", "0L AS offset"))
    )
    return flatten_struct(packed_df, "whole", "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` and per-chunk ``doc_ids`` and ``lengths``."""
    sorted_chunks = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(*named_columns(pieces=sorted_chunks))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> joined || ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
