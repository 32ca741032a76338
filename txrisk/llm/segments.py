"""Partition-based signatures for exact set similarity joins (Deng, Li, Wen and Feng, 2015).

The shingle space is hash-partitioned into segments. Two similar sets differ in at most H shingles.
Each segment is assigned a depth of 0, 1 or 2, such that the depths sum to H + 1. By the pigeonhole
principle, there is a segment where the sets differ by less than its depth: their subsets in that
segment are identical or differ by one shingle. It is therefore enough to index each subset and its
1-deletion variants, and each set can choose the depths that generate the fewest candidates.

The number of segments depends on the size band. A pair is matched in the band of its smaller set,
which is either the larger set's own band or the one below.
"""

from fractions import Fraction
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np

from txrisk.llm.arrays import (
    lengths_to_bounds,
    change_mask,
    splitmix64,
    sequence_ids,
    sequence_ids_at,
    ranges,
    window_hashes,
)
from txrisk.llm.words import Words


class Sets(NamedTuple):
    """The distinct shingle hashes of each text in a batch."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> "Sets":
        """Build shingle sets. A text under `width` words is one shingle, or none if it has no words."""
        counts = words.counts
        padded_bounds = lengths_to_bounds(np.maximum(counts, width))
        hashes = np.zeros(padded_bounds[-1], np.uint64)
        hashes[ranges(padded_bounds[:-1], counts)] = words.hashes()
        n_windows = np.maximum(counts - width + 1, counts > 0)
        shingles = splitmix64(
            window_hashes(hashes, width)[ranges(padded_bounds[:-1], n_windows)]
        )
        bounds = lengths_to_bounds(n_windows)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        distinct_indices = np.flatnonzero(change_mask(shingles, sequence_ids(bounds)))
        return cls(
            shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


class SegmentedSets(NamedTuple):
    """Sets partitioned into segments. Assignment `i` maps set `owner[i]` to size band `band[i]`.

    Its segment signatures are `whole[bounds[i]:bounds[i + 1]]`. For each of `shingles`, `slot` is
    the index of its segment in `whole`. Signatures are sums of hashes, so a shingle is deleted by
    subtracting its hash.
    """

    owner: np.ndarray
    band: np.ndarray
    is_home: np.ndarray
    bounds: np.ndarray
    whole: np.ndarray
    is_filled: np.ndarray
    shingles: np.ndarray
    slot: np.ndarray


class Partitioning:
    """Size bands and their segments for a Jaccard threshold, stored as the exact ratio `num / den`."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self.num, self.den = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        growth_factor = max(Fraction(3, 2), Fraction(self.den, self.num))
        edges = [1]
        while edges[-1] < 1 << 31:
            edges.append(ceil(edges[-1] * growth_factor))
        self.edges = np.array(edges)

    def are_similar(self, overlap, size, other_size):
        return self.den * overlap >= self.num * (size + other_size - overlap)

    def most_differences(self, size, other_size):
        """Return the maximum symmetric difference size for two similar sets of these sizes."""
        return (size + other_size) * (self.den - self.num) // (self.den + self.num)

    def largest_partner(self, size):
        return size * self.den // self.num

    def largest_in(self, band):
        return self.edges[band + 1] - 1

    def largest_met(self, sizes: np.ndarray, segmented: SegmentedSets) -> np.ndarray:
        """Return the maximum size of a matching set for each band assignment, given its set's size."""
        return np.where(
            segmented.is_home,
            self.largest_partner(sizes),
            self.largest_in(segmented.band),
        )

    def n_segments(self, band):
        """Return the segment count: about 10% above the allowed differences, to offset empty segments."""
        max_size = self.largest_in(band)
        return (
            self.most_differences(max_size, self.largest_partner(max_size)) * 11 // 10
            + 3
        )

    def cut(self, sets: Sets) -> SegmentedSets:
        """Segment each set in its own size band, and in the band below if that can hold a match."""
        non_empty = np.flatnonzero(sets.sizes)
        primary_bands = sequence_ids_at(self.edges, sets.sizes[non_empty])
        needs_lower_band = (
            sequence_ids_at(
                self.edges, -(-sets.sizes[non_empty] * self.num // self.den)
            )
            < primary_bands
        )
        set_ids = np.concatenate([non_empty, non_empty[needs_lower_band]])
        bands = np.concatenate([primary_bands, primary_bands[needs_lower_band] - 1])
        sizes = sets.sizes[set_ids]
        n_segments = self.n_segments(bands)
        bounds = lengths_to_bounds(n_segments)

        shingles = sets.shingles[ranges(sets.bounds[set_ids], sizes)]
        segment_ids = (shingles >> 33).view(np.int64) * np.repeat(
            n_segments, sizes
        ) >> 31
        slots = np.repeat(bounds[:-1], sizes) + segment_ids
        signatures = splitmix64(ranges(bands << 40, n_segments))
        np.add.at(signatures, slots, shingles)
        is_filled = np.zeros(len(signatures), bool)
        is_filled[slots] = True
        is_primary = np.arange(len(set_ids)) < len(non_empty)
        return SegmentedSets(
            set_ids, bands, is_primary, bounds, signatures, is_filled, shingles, slots
        )


def cheapest_depths(
    first_cost: np.ndarray, second_cost: np.ndarray, total: int
) -> np.ndarray:
    """Greedily allocate segment depths summing to `total`, given the marginal costs of depths 1 and 2.

    The second step requires the first, so when it is cheaper both are assigned their mean cost.
    """
    mean_cost = (first_cost + second_cost) / 2
    step_costs = np.column_stack(
        [np.minimum(first_cost, mean_cost), np.maximum(second_cost, mean_cost)]
    )
    selected_steps = np.argsort(step_costs.ravel(), kind="stable")[:total]
    return np.bincount(selected_steps // 2, minlength=len(first_cost))
