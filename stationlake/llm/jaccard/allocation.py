"""Index subsets and their one-deletion neighborhoods, and select each document's cheapest probes.

The inverted index has two posting lists per signature: documents with that subset, and documents
with that subset after one deletion. The lists are never materialized. Each shard counts its local
postings and receives the counts from the other shards, which gives it the cost of every probe.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stationlake.llm.jaccard.parcels import pack_by_destination
from stationlake.llm.jaccard.segments import SizeBands
from stationlake.llm.support.batches import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    segment_sums,
    flatten_lists,
)
from stationlake.llm.support.shingles import hashed_shingles
from stationlake.llm.support.words import Words

REPLY_SCHEMA = (
    "destination bigint, keys array<bigint>, n_whole array<int>, n_cut array<int>"
)
PARTIAL_COUNT_SCHEMA = f"{REPLY_SCHEMA}, shard bigint"
ENTRY_SCHEMA = (
    "doc_id bigint, shard bigint, group_size bigint, text string, n_shingles bigint, "
    "probes array<bigint>, far_probes array<bigint>, listed array<bigint>, far_listed array<bigint>"
)


class _ShardIndex:
    """A shard's distinct signatures (``keys``) and the key index of each subset and deletion."""

    def __init__(self, shard: pa.Table, bands: SizeBands, width: int) -> None:
        self.sets = hashed_shingles(Words.of(shard["text"].combine_chunks()), width)
        self.segmented = bands.cut(self.sets)
        signatures = [self.segmented.signature, self.segmented.deletions()]
        self.keys, key_idx = np.unique(np.concatenate(signatures), return_inverse=True)
        self.whole, self.cut = np.split(key_idx, [len(self.segmented.signature)])
        self.n_whole = np.bincount(self.whole, minlength=len(self.keys))
        self.n_cut = np.bincount(self.cut, minlength=len(self.keys))


def tally(shard: pa.Table, bands: SizeBands, width: int, n_buckets: int) -> pa.Table:
    """Return one shard's posting list lengths, grouped by destination bucket."""
    index = _ShardIndex(shard, bands, width)
    rows = pack_by_destination(
        index.keys % n_buckets,
        keys=index.keys,
        n_whole=index.n_whole.astype(np.int32),
        n_cut=index.n_cut.astype(np.int32),
    )
    return pa.table(
        rows.append_column("shard", pa.repeat(shard["shard"][0], len(rows)))
    )


def reply(bucket: pa.Table) -> pa.Table:
    """For each shard's keys, return the posting list lengths summed over the other shards.

    Keys with no remote match are omitted. Two deletions do not count as a match.
    """
    keys, row_idx = flatten_lists(bucket["keys"])
    key_idx = np.unique(keys, return_inverse=True)[1]
    n_subsets, n_deletions = (
        flatten_lists(bucket[name])[0] for name in ("n_whole", "n_cut")
    )
    n_remote_subsets, n_remote_deletions = (
        np.minimum(
            np.bincount(key_idx, counts)[key_idx] - counts, np.iinfo(np.int32).max
        ).astype(np.int32)
        for counts in (n_subsets, n_deletions)
    )
    matched = (n_remote_subsets > 0) | (n_subsets > 0) & (n_remote_deletions > 0)
    shards = bucket["shard"].to_numpy()[row_idx[matched]]
    return pa.table(
        pack_by_destination(
            shards,
            keys=keys[matched],
            n_whole=n_remote_subsets[matched],
            n_cut=n_remote_deletions[matched],
        )
    )


def choose_depths(
    first_cost: np.ndarray,
    second_cost: np.ndarray,
    n_segments: np.ndarray,
    total_depth: np.ndarray,
) -> np.ndarray:
    """Greedily assign each segment a probe depth of 0, 1 or 2, summing to ``total_depth`` per set.

    The cost of a depth increment is the number of postings it adds, and the cheapest are selected
    first. The second increment requires the first, so it is never ranked as cheaper.
    """
    step_cost = np.column_stack(
        [first_cost, np.maximum(first_cost, second_cost)]
    ).ravel()
    cost_order = np.lexsort([step_cost, lengths_to_parent_indices(2 * n_segments)])
    selected_steps = cost_order[
        concat_ranges(lengths_to_offsets(2 * n_segments)[:-1], total_depth)
    ]
    return np.bincount(selected_steps // 2, minlength=len(first_cost))


def allocate(
    shard: pa.Table, replies: pa.Table, bands: SizeBands, width: int
) -> pa.Table:
    """Add the posting lists that each document queries (``probes``) and appears in (``listed``).

    Subset lists are keyed by signature, and deletion lists by its bitwise complement. Lists that
    cannot produce a match are omitted. The ``far_`` columns repeat the lists that can produce a
    match with a document in another shard.
    """
    index = _ShardIndex(shard, bands, width)
    segmented, keys = index.segmented, index.keys
    n_remote_subsets, n_remote_deletions = np.zeros((2, len(keys)), np.int64)
    reply_key_idx = np.searchsorted(keys, flatten_lists(replies["keys"])[0])
    n_remote_subsets[reply_key_idx] = flatten_lists(replies["n_whole"])[0]
    n_remote_deletions[reply_key_idx] = flatten_lists(replies["n_cut"])[0]
    n_total_subsets = index.n_whole + n_remote_subsets
    n_total_deletions = index.n_cut + n_remote_deletions

    # A set probes only its own size band, looking for sets of equal or smaller size.
    sizes = index.sets.sizes[segmented.owner[: segmented.n_home]]
    n_segments = segmented.n_segments[: segmented.n_home]
    own_band = slice(n_segments.sum())
    first_cost = n_total_subsets[index.whole] - 1
    second_cost = n_total_deletions[index.whole] + segment_sums(
        n_total_subsets[index.cut], lengths_to_offsets(segmented.fill)
    )
    depth = np.zeros(len(segmented.fill), np.int64)
    total_depth = bands.max_distance(sizes, sizes) + 1
    depth[own_band] = choose_depths(
        first_cost[own_band], second_cost[own_band], n_segments, total_depth
    )

    subset_doc_idx = np.repeat(segmented.owner, segmented.n_segments)
    subsets = keys[index.whole]
    deletions = keys[index.cut]
    deletion_doc_idx = np.repeat(subset_doc_idx, segmented.fill)
    is_depth_two = np.repeat(depth == 2, segmented.fill)
    entries = shard.select(["doc_id", "shard", "group_size", "text"])
    entries = entries.append_column("n_shingles", pa.array(index.sets.sizes))
    for prefix, has_equal, has_longer, has_shorter in (
        (
            "",
            first_cost > 0,
            n_total_deletions[index.whole] > 0,
            n_total_subsets[index.cut] > 0,
        ),
        (
            "far_",
            n_remote_subsets[index.whole] > 0,
            n_remote_deletions[index.whole] > 0,
            n_remote_subsets[index.cut] > 0,
        ),
    ):
        probes = [
            (subset_doc_idx, subsets, has_equal & (depth >= 1)),
            (subset_doc_idx, ~subsets, has_longer & (depth == 2)),
            (deletion_doc_idx, deletions, has_shorter & is_depth_two),
        ]
        postings = [
            (subset_doc_idx, subsets, has_equal | has_longer),
            (deletion_doc_idx, ~deletions, has_shorter),
        ]
        entries = entries.append_column(
            f"{prefix}probes", _group_by_document(probes, len(shard))
        )
        entries = entries.append_column(
            f"{prefix}listed", _group_by_document(postings, len(shard))
        )
    return entries


def _group_by_document(
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], n_docs: int
) -> pa.Array:
    """Filter each (document indices, values, mask) tuple and collect one list per document."""
    doc_idx = np.concatenate([part_doc_idx[mask] for part_doc_idx, _, mask in parts])
    values = np.concatenate([part_values[mask] for _, part_values, mask in parts])
    counts = np.bincount(doc_idx, minlength=n_docs)
    return to_list_array(
        values[np.argsort(doc_idx, kind="stable")], lengths_to_offsets(counts)
    )
