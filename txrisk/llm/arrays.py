"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

Sequence `i` occupies `bounds[i]:bounds[i + 1]` of the flat array, as in an Arrow list column.
"""

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with SplitMix64."""
    hashes = values.astype(np.uint64) + np.uint64(_GOLDEN_RATIO)
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, doubling the window width on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * np.uint64(
            pow(_GOLDEN_RATIO, current_width, 1 << 64)
        )
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sequence_ids_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, side="right") - 1


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sequence_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each sequence. Empty sequences sum to 0."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return totals


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row where any of `columns` differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def group_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive rows that are equal in all `columns`."""
    return np.append(np.flatnonzero(change_mask(*columns)), len(columns[0]))


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any interval. Intervals may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mask_to_intervals(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal intervals in which `mask` is true."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def list_column(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    """Return the bounds of each list within `lists.flatten()`, treating null lists as empty."""
    return lengths_to_bounds(lists.value_lengths().fill_null(0).to_numpy())


class HashLookup:
    """Lookup for a small set of hashes. A bitmap rejects most misses before the binary search."""

    def __init__(self, known: np.ndarray):
        self.known = np.unique(known)
        self._shift = 64 - max(16, len(self.known).bit_length() + 5)
        self._flags = np.zeros(1 << (64 - self._shift), bool)
        self._flags[self.known >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each match in `hashes` and its corresponding index in `known`."""
        candidates = np.flatnonzero(self._flags[(hashes >> self._shift).view(np.int64)])
        slots = np.searchsorted(self.known, hashes[candidates], side="right") - 1
        is_known = self.known[slots] == hashes[candidates]
        return candidates[is_known], slots[is_known]
