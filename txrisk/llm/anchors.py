"""Split texts into runs of sliding windows so that duplicate windows can be grouped cheaply.

A window is a fixed number of consecutive units (bytes or words). Its anchor (minimizer) is the
shorter n-gram within it that has the lowest hash. Identical windows have identical anchors, and
adjacent windows usually share an anchor, so one key represents a whole run of windows. A run with
a unique anchor contains no duplicate windows and can be skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txrisk.llm.arrays import (
    group_bounds,
    list_bounds,
    sequence_ids,
    sequence_ids_at,
    ranges,
    window_hashes,
)
from txrisk.llm.sieve import Entries, find_duplicate_key_marks

_POSITION_BITS = np.uint64(0xFFFFFFFF)


class UnitHashes(NamedTuple):
    """Per-byte or per-word hashes for a batch of texts, with the boundary offsets of each text."""

    hashes: np.ndarray
    bounds: np.ndarray


class Runs(NamedTuple):
    """Parallel arrays: run `i` spans `length[i]` windows of text `text[i]`, from `start[i]`.

    `loops[i]` is true if the anchor repeats consecutively, as in periodic text. Only then can two
    windows within the same run be identical.
    """

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    loops: np.ndarray

    def take(self, indexer: np.ndarray) -> "Runs":
        return Runs(*(values[indexer] for values in self))


@dataclass(frozen=True)
class Anchoring:
    """A minimizer scheme with windows of `window` units and anchors of `width` units."""

    window: int
    width: int

    @property
    def longest_run(self) -> int:
        return self.window - self.width + 1

    def runs(self, units: UnitHashes) -> Runs:
        """Group the windows of each text into runs, assigning each window to exactly one run."""
        hashes = window_hashes(units.hashes, self.width)
        anchor_positions = self._lowest_positions(hashes)
        text_starts = units.bounds[:-1]
        window_stops = units.bounds[1:] - self.window + 1

        is_boundary = np.ones(len(anchor_positions) + 1, bool)
        is_boundary[1:-1] = anchor_positions[1:] != anchor_positions[:-1]
        is_boundary[text_starts[window_stops > text_starts]] = is_boundary[
            window_stops[window_stops > text_starts]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        text_ids = sequence_ids_at(units.bounds, boundaries[:-1])
        in_bounds = boundaries[:-1] < window_stops[text_ids]
        text_ids = text_ids[in_bounds]
        start = boundaries[:-1][in_bounds]
        end = boundaries[1:][in_bounds]
        anchor = hashes[anchor_positions[start]].view(np.int64)

        # In periodic text the anchor shifts every period. Split such spans at fixed intervals.
        span_bounds = group_bounds(text_ids, anchor)
        first = span_bounds[:-1]
        last = span_bounds[1:] - 1
        n_runs = -((start[first] - end[last]) // self.longest_run)
        first = np.repeat(first, n_runs)
        last = np.repeat(last, n_runs)
        start = start[first] + self.longest_run * ranges(0, n_runs)
        length = np.minimum(end[last] - start, self.longest_run)
        return Runs(
            text_ids[first],
            start - text_starts[text_ids[first]],
            length,
            anchor[first],
            last > first,
        )

    def shared_runs(
        self,
        texts_df: DataFrame,
        hash_units: Callable[[pa.Array], UnitHashes],
        expected_units: int,
    ) -> DataFrame:
        """Return `doc_id` and `marks` encoding the runs whose anchor repeats in the corpus."""

        def build_entries(batch: pa.RecordBatch) -> Entries:
            runs = self.runs(hash_units(batch["text"]))
            runs = runs.take(np.repeat(np.arange(len(runs.text)), 1 + runs.loops))
            marks = runs.start * (self.window + 1) + runs.length
            return Entries(runs.anchor, batch["doc_id"].to_numpy()[runs.text], marks)

        return find_duplicate_key_marks(
            texts_df, build_entries, 2 * expected_units // (self.longest_run + 1)
        )

    def read_marks(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode `marks` into run start offsets and lengths."""
        return np.divmod(marks, self.window + 1)

    def marked_runs(self, units: UnitHashes, marks: pa.ListArray) -> Runs:
        starts, _ = self.read_marks(marks.flatten().to_numpy())
        is_marked = np.zeros(len(units.hashes), bool)
        is_marked[units.bounds[sequence_ids(list_bounds(marks))] + starts] = True
        runs = self.runs(units)
        return runs.take(is_marked[units.bounds[runs.text] + runs.start])

    def _lowest_positions(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each window's minimum hash, taking the leftmost on ties."""
        minima = hashes & ~_POSITION_BITS
        minima |= np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < self.longest_run:
            step = min(span, self.longest_run - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return minima.astype(np.uint32)
