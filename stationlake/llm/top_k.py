"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are packed into blocks, and each pair of blocks is scored as one matrix
product. The full score matrix is never stored or sorted. Instead, each pass aggregates a histogram
per query across all blocks and narrows the query's range to the bin containing its kth score,
until the range is a single value. A final pass emits the scores above that threshold, plus as many
ties as are still needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationlake.functions.sql import add_columns, named_columns
from stationlake.llm.support.batches import concat_ranges, flatten_lists
from stationlake.llm.support.phases import materialize, materialize_with_metrics

VECTORS_PER_BLOCK = 4096

_BIN_BITS = 8
_SCORES_PER_BATCH = 1 << 18

# Components and scores are clamped to this magnitude so that their differences fit in 64 bits.
MAX_MAGNITUDE = (1 << 62) - 1
_DOUBLE_EXACT_LIMIT = 1 << 52


def quantize(embedding: str, scale: int) -> str:
    """Return SQL that quantizes a float vector to ``floor(scale * x)``; null unless every ``x`` is finite."""
    scaled = (
        f"least(greatest({scale} * double(x), {-MAX_MAGNITUDE}D), {MAX_MAGNITUDE}D)"
    )
    is_finite = f"forall({embedding}, x -> abs(x) < double('inf'))"
    return f"if({is_finite}, transform({embedding}, x -> floor({scaled})), NULL)"


def _prepare_vectors(
    vectors: DataFrame, block_vectors: int
) -> tuple[DataFrame, int, float]:
    """Drop rows with nulls, deduplicate by ``id`` and assign each ``vector`` to a ``block``.

    Returns the vectors, the number of blocks and the maximum norm.
    """
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    valid_df, metrics = materialize_with_metrics(
        vectors.toDF("id", "vector")
        .filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy(*named_columns(id="bigint(id)"))
        .agg(*named_columns(vector="min(CAST(vector AS array<bigint>))")),
        longest=f"max({squared_norm})",
    )
    n_blocks = metrics["n_rows"] // block_vectors + 1
    blocked_df = add_columns(valid_df, block=f"int(pmod(xxhash64(id), {n_blocks}))")
    return blocked_df, n_blocks, sqrt(metrics["longest"] or 0)


def _pack_blocks(vectors: DataFrame) -> DataFrame:
    """Return one row per block, with its ``members`` sorted by id."""
    member_columns = ", ".join(
        column for column in vectors.columns if column != "block"
    )
    members = f"sort_array(collect_list(struct({member_columns})))"
    return vectors.groupBy("block").agg(*named_columns(members=members))


def _inner_products(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of queries with their exact scores.

    Double precision is fast, and exact unless the product of two vectors' norms is very large.
    Only those pairs are recomputed with arbitrary-precision integers.
    """
    left = queries.astype(np.float64)
    right = candidates.astype(np.float64)
    left_norms, right_norms = (
        np.linalg.norm(matrix, axis=1) for matrix in (left, right)
    )
    needs_rescoring = left_norms * right_norms.max(initial=0) >= _DOUBLE_EXACT_LIMIT
    batch_size = _SCORES_PER_BATCH // (len(candidates) + 1) + 1
    for start in range(0, max(len(queries), 1), batch_size):
        query_slice = slice(start, start + batch_size)
        with np.errstate(invalid="ignore"):
            scores = (left[query_slice] @ right.T).astype(np.int64)
        for row in np.flatnonzero(needs_rescoring[query_slice]):
            may_be_inexact = (
                left_norms[start + row] * right_norms >= _DOUBLE_EXACT_LIMIT
            )
            exact_scores = candidates[may_be_inexact].astype(object) @ queries[
                start + row
            ].astype(object)
            scores[row, may_be_inexact] = exact_scores.clip(
                -MAX_MAGNITUDE, MAX_MAGNITUDE
            )
        yield query_slice, scores


class _Tile:
    """A query block paired with a candidate block for scoring."""

    def __init__(
        self, queries: pa.Table, candidates: pa.Table, exclude_self: bool
    ) -> None:
        self.queries, self.candidates = (
            block["members"].combine_chunks().flatten()
            for block in (queries, candidates)
        )
        self.query_ids = self.queries.field("id").to_numpy()
        self.vec_ids = self.candidates.field("id").to_numpy()
        self.low = self.queries.field("low").to_numpy()
        self.wanted = self.queries.field("wanted").to_numpy()
        self._skip_own = exclude_self

    def _matrix(self, members: pa.StructArray) -> np.ndarray:
        values, rows = flatten_lists(members.field("vector"))
        lengths = np.bincount(rows, minlength=len(members))
        matrix = np.zeros((len(members), lengths.max(initial=0)), np.int64)
        matrix[rows, concat_ranges(np.zeros_like(lengths), lengths)] = values
        return matrix

    def heights(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield query slices with their margins (score minus ``low``). Excluded pairs are negative."""
        queries = self._matrix(self.queries)
        candidates = self._matrix(self.candidates)
        n_dims = min(queries.shape[1], candidates.shape[1])
        for query_slice, margins in _inner_products(
            queries[:, :n_dims], candidates[:, :n_dims]
        ):
            margins -= self.low[query_slice, None]
            if self._skip_own:
                margins[self.query_ids[query_slice, None] == self.vec_ids] = -1
            yield query_slice, margins


def _score_histograms(
    tile: _Tile, range_bits: int, shift: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield per-query score histograms, omitting lower bins once this tile alone has enough candidates."""
    n_bins = 1 << (range_bits - shift)
    for query_slice, margins in tile.heights():
        margins >>= shift
        # Out-of-range scores go into extra underflow and overflow bins.
        flat_indices = (
            margins.clip(-1, n_bins)
            + (np.arange(len(margins)) * (n_bins + 2) + 1)[:, None]
        )
        counts = np.bincount(
            flat_indices.ravel(), minlength=len(margins) * (n_bins + 2)
        )
        counts = counts.reshape(-1, n_bins + 2)[:, 1:-1]
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bins = np.nonzero(
            (counts > 0) & (counts_above < tile.wanted[query_slice, None])
        )
        yield {
            "id": tile.query_ids[query_slice][rows],
            "bin": bins,
            "n": counts[rows, bins],
        }


def _select_top_candidates(tile: _Tile) -> Iterator[dict[str, np.ndarray]]:
    """Yield candidates above each query's kth score, plus up to ``wanted`` ties, lowest id first."""
    for query_slice, margins in tile.heights():
        rows, columns = np.nonzero(margins >= 0)
        eligible_margins = margins[rows, columns]
        tie_ranks = np.cumsum(eligible_margins == 0) - (eligible_margins == 0)
        tie_ranks -= tie_ranks[np.searchsorted(rows, rows)]
        is_selected = (eligible_margins > 0) | (
            tie_ranks < tile.wanted[query_slice][rows]
        )
        yield {
            "query_id": tile.query_ids[query_slice][rows[is_selected]],
            "vec_id": tile.vec_ids[columns[is_selected]],
            "score": eligible_margins[is_selected]
            + tile.low[query_slice][rows[is_selected]],
        }


def _narrow_search_bounds(
    search_state: DataFrame, histograms: DataFrame, shift: int
) -> DataFrame:
    """Raise each query's ``low`` to its kth score's bin and subtract higher bins' counts from ``wanted``."""
    bins_df = add_columns(
        histograms.groupBy("id", "bin").agg(*named_columns(n="sum(n)")),
        above="sum(n) OVER (PARTITION BY id ORDER BY bin DESC) - n",
    )
    kth_bin_df = (
        bins_df.join(search_state.select("id", "wanted"), "id")
        .filter("above < wanted")
        .groupBy("id")
        .agg(*named_columns(bin="min(bin)", above="max(above)"))
    )
    updated_df = add_columns(
        search_state.join(kth_bin_df, "id"),
        low=f"low + shiftleft(bin, {shift})",
        wanted="wanted - above",
    )
    return updated_df.select(search_state.columns)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_vectors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs have two columns: an id and an integer vector. Returns ``query_id``, a one-based
    ``rank``, ``vec_id`` and ``score``. Ties are broken by lowest id. With ``exclude_self``, a
    query never matches the candidate with the same id.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the lexicographically
    smallest vector. Shorter vectors are zero-padded. Scores are clamped to ``MAX_MAGNITUDE`` in
    absolute value. Empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    queries, n_query_blocks, max_query_norm = _prepare_vectors(queries, block_vectors)
    candidates, n_candidate_blocks, max_candidate_norm = _prepare_vectors(
        candidates, block_vectors
    )
    score_bound = min(
        int(max_query_norm * max_candidate_norm * 1.001) + 1, MAX_MAGNITUDE
    )
    candidate_tiles = materialize(_pack_blocks(candidates)).selectExpr(
        f"explode(sequence(0, {n_query_blocks - 1})) AS query_block", "block", "members"
    )

    def run_scoring_pass(
        search_state: DataFrame, tile_fn: Callable, schema: str
    ) -> DataFrame:
        def score_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            tile = _Tile(query_block, candidate_block, exclude_self)
            return pa.concat_tables(map(pa.table, tile_fn(tile)))

        query_tiles = _pack_blocks(search_state).selectExpr(
            "block",
            f"explode(sequence(0, {n_candidate_blocks - 1})) AS candidate_block",
            "members",
        )
        tiles = query_tiles.groupBy("block", "candidate_block").cogroup(
            candidate_tiles.groupBy("query_block", "block")
        )
        return tiles.applyInArrow(score_tile, schema)

    search_state = add_columns(queries, low=f"{-score_bound}L", wanted=f"{k}L")
    range_bits = (2 * score_bound).bit_length()
    while range_bits:
        shift = max(range_bits - _BIN_BITS, 0)
        histogram_fn = partial(_score_histograms, range_bits=range_bits, shift=shift)
        histograms = run_scoring_pass(
            search_state, histogram_fn, "id bigint, bin bigint, n bigint"
        )
        search_state, range_bits = (
            materialize(_narrow_search_bounds(search_state, histograms, shift)),
            shift,
        )

    selected_df = run_scoring_pass(
        search_state,
        _select_top_candidates,
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    ranked_df = selected_df.selectExpr("query_id", f"{rank} AS rank", "vec_id", "score")
    return ranked_df.filter(f"rank <= {k}")
