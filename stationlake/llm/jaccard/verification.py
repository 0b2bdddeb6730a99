"""Verify candidate pairs in a tile: one shard's documents, or those matched across two shards.

Intersections are computed on the actual words, not on hashes. A tile returns one row per document
instead of per pair, so large near-duplicate clusters cost matrix multiplications rather than rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stationlake.llm.jaccard.segments import SizeBands
from stationlake.llm.support.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    flatten_lists,
)
from stationlake.llm.support.shingles import exact_shingles
from stationlake.llm.support.words import Words

LINK_SCHEMA = "doc_id bigint, peer bigint, n_links bigint"

# Approximate cost of enumerating one pair, measured in cells of a matrix product.
_CELLS_PER_PAIR = 400
_MAX_CELLS_PER_CHUNK = 1 << 18

# Parallel arrays of keys and their document indices.
Postings = tuple[np.ndarray, np.ndarray]


def _row_slices(n_docs: int) -> list[slice]:
    """Split a tile's matrix into row chunks to avoid full-size temporary arrays."""
    step = _MAX_CELLS_PER_CHUNK // (n_docs + 1) + 1
    return [slice(start, start + step) for start in range(0, n_docs, step)]


def count_shared_keys(left: Postings, right: Postings, n_docs: int) -> np.ndarray:
    """Count, for each document pair (i, j), the left keys of i that are also right keys of j."""
    unique_keys, key_ids = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    left_key, right_key = np.split(key_ids, [len(left[0])])
    n_left, n_right = (
        np.bincount(key, minlength=len(unique_keys)) for key in (left_key, right_key)
    )
    is_frequent = n_left * n_right * _CELLS_PER_PAIR > n_docs * n_docs
    overlap = np.zeros((n_docs, n_docs), np.int32)

    column = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    n_columns = int(is_frequent.sum())
    step = _MAX_CELLS_PER_CHUNK // n_docs + 1
    for start in range(0, n_columns, step):
        factors = np.zeros((2, n_docs, min(step, n_columns - start)), np.float32)
        for factor, key, doc in zip(
            factors, (left_key, right_key), (left[1], right[1])
        ):
            in_chunk = (start <= column[key]) & (column[key] < start + step)
            factor[doc[in_chunk], column[key[in_chunk]] - start] = 1
        for rows in _row_slices(n_docs):
            overlap[rows] += (factors[0, rows] @ factors[1].T).astype(np.int32)

    right_docs = right[1][np.argsort(right_key)]
    right_offsets = lengths_to_offsets(n_right)
    rare_idx = np.flatnonzero(~is_frequent[left_key])
    chunk_ids = np.cumsum(n_right[left_key[rare_idx]]) // _MAX_CELLS_PER_CHUNK
    for chunk in np.split(rare_idx, np.flatnonzero(np.diff(chunk_ids)) + 1):
        key = left_key[chunk]
        matched_docs = right_docs[concat_ranges(right_offsets[key], n_right[key])]
        cells = np.repeat(left[1][chunk] * n_docs, n_right[key]) + matched_docs
        np.add.at(overlap.ravel(), cells, np.int32(1))
    return overlap


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each document with the minimum index in its component, using breadth-first search."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def verify(tile: pa.Table, bands: SizeBands, width: int) -> pa.Table:
    """Return each linked document's minimum reachable id (``peer``) and link count in the tile."""
    tile = tile.sort_by("doc_id")
    probe_hits = (
        count_shared_keys(
            flatten_lists(tile["probes"]), flatten_lists(tile["listed"]), len(tile)
        )
        > 0
    )
    is_candidate = probe_hits | probe_hits.T
    np.fill_diagonal(is_candidate, False)
    if tile["low"][0] != tile["high"][0]:
        shard = tile["shard"].to_numpy()
        is_candidate &= shard[:, None] != shard
    candidate_idx = np.flatnonzero(is_candidate.any(axis=0))
    tile = tile.take(candidate_idx)

    is_link = is_candidate[np.ix_(candidate_idx, candidate_idx)]
    n_links = np.zeros(len(tile), np.int64)
    if len(tile):
        shingle_sets = exact_shingles(Words.of(tile["text"].combine_chunks()), width)
        postings = (shingle_sets.values, lengths_to_parent_indices(shingle_sets.sizes))
        overlap = count_shared_keys(postings, postings, len(tile))
        for rows in _row_slices(len(tile)):
            is_link[rows] &= bands.is_link(
                overlap[rows].astype(np.int64),
                shingle_sets.sizes[rows, None],
                shingle_sets.sizes,
            )
            n_links[rows] = is_link[rows] @ tile["group_size"].to_numpy()

    doc_ids = tile["doc_id"].to_numpy()
    peers = doc_ids[_label_components(is_link)]
    return pa.table({"doc_id": doc_ids, "peer": peers, "n_links": n_links}).filter(
        n_links > 0
    )
