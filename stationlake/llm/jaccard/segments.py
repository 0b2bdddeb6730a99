"""Group sets into size bands and partition each band's shingle space into segments.

Similar sets differ in at most ``max_distance`` shingles. Sets in a band hash their shingles into
more segments than that, so by the pigeonhole principle a similar pair has equal subsets in some
segment. More generally, assign each segment a depth of 0, 1 or 2, summing to more than the distance.
Then in some segment the subsets differ by less than its depth: they are equal, or differ by a
single deletion. Hash collisions only make sets look closer, so they never cause false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np

from stationlake.llm.support.batches import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from stationlake.llm.support.shingles import SortedSets
from stationlake.llm.support.words import mix64

_BAND_RATIO = Fraction(3, 2)
_MAX_SET_SIZE = 1 << 31

# Extra segments beyond the pigeonhole minimum, so a set can skip those with frequent signatures.
_SPARE_SHARE = 10
_SPARE_SEGMENTS = 3


@dataclass(frozen=True)
class SegmentedSets:
    """Sets partitioned into segments, once for each band they are assigned to.

    Each assignment has an ``owner`` (set index), ``n_segments`` slots and a ``reach`` (maximum
    distance to a match in that band). The ``n_home`` primary-band assignments come first. Each slot
    has its subset's ``signature`` and size (``fill``); ``shingles`` lists the members in slot order.
    """

    owner: np.ndarray
    n_home: int
    n_segments: np.ndarray
    reach: np.ndarray
    signature: np.ndarray
    fill: np.ndarray
    shingles: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return the signature of every single-shingle deletion, aligned with ``shingles``."""
        return np.repeat(self.signature, self.fill) - self.shingles


class SizeBands:
    """Size bands for a Jaccard threshold. Each pair is matched in the band of its larger set."""

    def __init__(self, threshold: float) -> None:
        min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
        if not 0 < min_jaccard <= 1:
            raise ValueError("A Jaccard threshold is above 0 and at most 1")
        self._shared = min_jaccard.numerator
        self._of = min_jaccard.denominator
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                min(
                    ceil(upper_bounds[-1] * max(_BAND_RATIO, 1 / min_jaccard)),
                    _MAX_SET_SIZE,
                )
            )
        self._tops = np.array(upper_bounds)
        max_distances = self.max_distance(self._tops, self._tops)
        self._n_segments = (
            max_distances + max_distances // _SPARE_SHARE + _SPARE_SEGMENTS
        )

    def is_link(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return overlap * self._of >= self._shared * (size + other_size - overlap)

    def max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between two linked sets of these sizes."""
        return (
            (self._of - self._shared) * (size + other_size) // (self._of + self._shared)
        )

    def cut(self, sets: SortedSets) -> SegmentedSets:
        """Segment each set in its primary band, and in the next band if a match could fall there."""
        primary_band = np.searchsorted(self._tops, sets.sizes)
        max_match_size = sets.sizes * self._of // self._shared
        primary_idx = np.flatnonzero(sets.sizes)
        next_band_idx = np.flatnonzero(max_match_size > self._tops[primary_band])
        owner = np.concatenate([primary_idx, next_band_idx])
        band = np.concatenate(
            [primary_band[primary_idx], primary_band[next_band_idx] + 1]
        )
        assigned = sets.take(owner)
        n_segments = self._n_segments[band]

        # Segments are hash ranges, so each subset is contiguous within a sorted set.
        slot_offsets = lengths_to_offsets(n_segments)
        slot = (assigned.values >> np.uint64(33)).view(np.int64)
        slot *= np.repeat(n_segments, assigned.sizes)
        slot >>= 31
        slot += np.repeat(slot_offsets[:-1], assigned.sizes)
        subset_sizes = np.bincount(slot, minlength=slot_offsets[-1])

        # Signatures are additive, so a shingle can be deleted by subtracting its hash.
        shingles = assigned.values.view(np.int64)
        signature = mix64(concat_ranges(band << 32, n_segments)).view(np.int64)
        signature += segment_sums(shingles, lengths_to_offsets(subset_sizes))
        max_size_in_band = np.minimum(max_match_size[owner], self._tops[band])
        max_distances = self.max_distance(assigned.sizes, max_size_in_band)
        return SegmentedSets(
            owner,
            len(primary_idx),
            n_segments,
            max_distances,
            signature,
            subset_sizes,
            shingles,
        )
