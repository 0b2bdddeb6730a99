"""Prune documents with a zero-cost probe allocation before any deletions are indexed.

A subset unique to one document guarantees at least one difference from every other document. Most
documents have more unique subsets than the maximum distance allows, so they cannot have a match.

Each shared subset also counts as a vote for the smallest id that contains it. The id with the most
votes is the document's *anchor*, which is used only to co-locate near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa

from stationlake.llm.jaccard.parcels import pack_by_destination, unpack_columns
from stationlake.llm.jaccard.segments import SizeBands
from stationlake.llm.support.batches import (
    to_list_array,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
    segment_sums,
    flatten_lists,
)
from stationlake.llm.support.shingles import hashed_shingles
from stationlake.llm.support.words import Words, mix64

PROFILE_SCHEMA = (
    "doc_id bigint, version bigint, n_shingles bigint, digest binary, spare bigint, "
    "signatures array<bigint>"
)
_MESSAGE_SCHEMA = "destination bigint, doc_ids array<bigint>"
SCATTERED_SCHEMA = f"{_MESSAGE_SCHEMA}, contents array<bigint>, kinds array<tinyint>"
VOTES_SCHEMA = f"{_MESSAGE_SCHEMA}, anchors array<bigint>, counts array<bigint>"
SHARED_SCHEMA = "doc_id bigint, anchor bigint, n_shared bigint"

_MAX_BATCH_BYTES = 2 << 20

# Payload types of the records emitted by ``scatter``.
_SIGNATURE, _SHARED_SIGNATURE, _VOTE = range(3)


def profile(
    batches: Iterator[pa.RecordBatch], bands: SizeBands, width: int
) -> Iterator[pa.RecordBatch]:
    """Compute each text's shingle count, digest and non-empty segment signatures.

    ``spare`` is the maximum number of shared signatures that still rules out a match.
    """
    for batch in split_batches(batches, "text", _MAX_BATCH_BYTES):
        words = Words.of(batch["text"])
        shingle_sets = hashed_shingles(words, width)
        segmented = bands.cut(shingle_sets)
        n_nonempty = segment_sums(
            segmented.fill > 0, lengths_to_offsets(segmented.n_segments)
        )
        max_shared = shingle_sets.sizes.copy()
        np.minimum.at(max_shared, segmented.owner, n_nonempty - segmented.reach - 1)
        owner_order = np.argsort(segmented.owner, kind="stable")
        slots = concat_ranges(
            lengths_to_offsets(n_nonempty)[owner_order], n_nonempty[owner_order]
        )
        n_signatures = np.bincount(segmented.owner, n_nonempty, len(batch)).astype(
            np.int64
        )
        signatures = segmented.signature[segmented.fill > 0][slots]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "n_shingles": shingle_sets.sizes,
                "digest": [sha256(text).digest() for text in words.normal_texts()],
                "spare": max_shared,
                "signatures": to_list_array(
                    signatures, lengths_to_offsets(n_signatures)
                ),
            }
        )


def _find_duplicate_signatures(
    signatures: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicated signatures and of each one's smallest-id occurrence."""
    order = np.argsort(signatures)
    ties = np.flatnonzero(np.diff(signatures[order]) == 0)
    dup_idx = order[np.union1d(ties, ties + 1)]
    dup_idx = dup_idx[np.lexsort([doc_ids[dup_idx], signatures[dup_idx]])]
    return dup_idx, dup_idx[np.searchsorted(signatures[dup_idx], signatures[dup_idx])]


def _hash_bucket(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    return mix64(doc_ids).view(np.int64) % n_buckets


def scatter(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition signatures into buckets, deduplicating within each batch to avoid hot keys.

    A signature repeated within a batch is emitted once, for its smallest id, and marked as shared.
    The other occurrences emit only votes, partitioned by document id.
    """
    for batch in batches:
        signatures, rows = flatten_lists(batch["signatures"])
        doc_ids = batch["doc_id"].to_numpy()[rows]
        kinds = np.full(len(rows), _SIGNATURE, np.int8)
        dup_idx, first_idx = _find_duplicate_signatures(signatures, doc_ids)
        kinds[dup_idx], kinds[first_idx] = _VOTE, _SHARED_SIGNATURE
        vote_idx = dup_idx[dup_idx != first_idx]
        anchors = doc_ids[first_idx[dup_idx != first_idx]]
        payloads = signatures.copy()
        bucket_ids = signatures % n_buckets
        payloads[vote_idx], bucket_ids[vote_idx] = anchors, _hash_bucket(
            doc_ids[vote_idx], n_buckets
        )
        yield pack_by_destination(
            bucket_ids, doc_ids=doc_ids, contents=payloads, kinds=kinds
        )


def _sum_votes(
    doc_ids: np.ndarray, anchors: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Sum votes per document and anchor, sorted by document and then by descending count."""
    votes = pa.table({"doc_id": doc_ids, "anchor": anchors, "n": counts})
    totals = votes.group_by(["doc_id", "anchor"], use_threads=False).aggregate(
        [("n", "sum")]
    )
    sort_keys = [
        ("doc_id", "ascending"),
        ("n_sum", "descending"),
        ("anchor", "ascending"),
    ]
    sorted_totals = totals.sort_by(sort_keys)
    return [sorted_totals[name].to_numpy() for name in ("doc_id", "anchor", "n_sum")]


def find_shared(bucket: pa.Table, n_buckets: int) -> pa.Table:
    """Convert a bucket's shared signatures to votes, and partition all votes by document id."""
    doc_ids, payloads, kinds = unpack_columns(bucket, "doc_ids", "contents", "kinds")
    anchors = np.where(kinds == _VOTE, payloads, doc_ids)
    is_shared = kinds != _SIGNATURE
    sig_idx = np.flatnonzero(kinds != _VOTE)
    dup_idx, first_idx = (
        sig_idx[idx]
        for idx in _find_duplicate_signatures(payloads[sig_idx], doc_ids[sig_idx])
    )
    anchors[dup_idx], is_shared[dup_idx] = doc_ids[first_idx], True
    voter_ids = doc_ids[is_shared]
    anchors = anchors[is_shared]
    voter_ids, anchors, counts = _sum_votes(voter_ids, anchors, np.ones_like(voter_ids))
    bucket_ids = _hash_bucket(voter_ids, n_buckets)
    return pa.table(
        pack_by_destination(
            bucket_ids, doc_ids=voter_ids, anchors=anchors, counts=counts
        )
    )


def count_shared(votes: pa.Table) -> pa.Table:
    """Return each document's ``anchor`` and shared signature count across all buckets."""
    voter_ids, anchors, counts = _sum_votes(
        *unpack_columns(votes, "doc_ids", "anchors", "counts")
    )
    doc_ids, starts = np.unique(voter_ids, return_index=True)
    n_shared = segment_sums(counts, np.append(starts, len(voter_ids)))
    return pa.table(
        {"doc_id": doc_ids, "anchor": anchors[starts], "n_shared": n_shared}
    )
