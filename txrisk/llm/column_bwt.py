"""Column-wise suffix sorting for collections of short strings.

Implements the Bauer-Cox-Rosone (BCR) algorithm, with the common-prefix extension by Cox, Garofalo,
Rosone and Sciortino. Each round processes one symbol of every string, from the last column to the
first, and inserts the suffixes starting there into the collection's Burrows-Wheeler transform
(BWT) and longest common prefix (LCP) array. No string comparisons are needed: the rank of a new
suffix is derived from the rank of the suffix one symbol shorter.

Both arrays are spilled to a file between rounds. Each round reads that file sequentially and writes
the next, so only one of the collections sharing the file is in memory at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from txrisk.llm.arrays import lengths_to_bounds

# BWT sentinel preceding each string's longest suffix so far. Byte values are offset by 1.
_NOTHING = 0


class SuffixCollection:
    """Strings whose suffixes are sorted together, with LCP values capped at `window` bytes.

    The strings' empty suffixes always occupy the first ranks.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int
    ):
        self.data = data
        self.starts = starts
        self.lengths = lengths
        self.window = window
        self.ranks = np.arange(len(starts))
        self.size = len(starts)

    def insert_column(self, column: int, bwt_lcp: np.ndarray) -> np.ndarray:
        """Insert the suffixes starting at `column` and return the BWT and LCP array as two rows."""
        active = np.flatnonzero(self.lengths > column)
        if not len(active):
            return bwt_lcp
        # Sort by descending rank so `reduceat` below does not also scan the gaps between ranges.
        active = active[np.argsort(-self.ranks[active])]
        old_ranks = self.ranks[active]
        symbols = self.data[self.starts[active] + column].astype(bwt_lcp.dtype) + 1
        bwt, lcp = np.pad(bwt_lcp, ((0, 0), (0, 1)))
        bwt[old_ranks] = symbols

        # Last-to-first (LF) mapping: suffixes with the same first symbol keep their relative order.
        order = np.argsort(bwt[:-1], kind="stable")
        is_extended = np.zeros(self.size, bool)
        is_extended[old_ranks] = True
        slots = np.flatnonzero(is_extended.take(order))
        slots = slots[np.argsort(-order[slots])]
        new_ranks = slots + len(active)

        # A new suffix's neighbours are extensions of the nearest suffixes with the same BWT symbol.
        pred = order[slots - 1]
        succ = order.take(slots + 1, mode="wrap")
        has_pred = (pred < old_ranks) & (bwt[pred] == symbols)
        has_succ = (succ > old_ranks) & (bwt[succ] == symbols)
        bounds = [
            np.where(has_pred, pred, old_ranks),
            old_ranks,
            np.where(has_succ, succ, old_ranks),
        ]
        min_lcp = np.minimum.reduceat(lcp, np.column_stack(bounds).ravel() + 1)
        new_lcp = np.minimum(min_lcp, self.window - 1) + 1

        self.ranks[active] = new_ranks
        self.size += len(active)
        is_existing = np.ones(self.size, bool)
        is_existing[new_ranks] = False
        updated = np.full((2, self.size), _NOTHING, bwt_lcp.dtype)
        updated[0][is_existing], updated[1][is_existing] = bwt[:-1], lcp[:-1]
        updated[1][new_ranks[has_pred]] = new_lcp[0::3][has_pred]
        updated[1][new_ranks[has_succ] + 1] = new_lcp[1::3][has_succ]
        return updated

    def window_classes(self, bwt_lcp: np.ndarray) -> np.ndarray:
        """Return a class ID per window of each string, in order. IDs match iff the windows do."""
        bwt, lcp = bwt_lcp
        class_by_rank = np.cumsum(lcp < self.window)
        next_suffix = np.argsort(bwt, kind="stable")
        counts = self.lengths - self.window + 1
        bounds = lengths_to_bounds(counts)
        classes = np.empty(bounds[-1], np.int64)
        ranks = self.ranks
        for offset in range(counts.max()):
            has_window = counts > offset
            classes[bounds[:-1][has_window] + offset] = class_by_rank[ranks[has_window]]
            ranks = next_suffix[ranks]
        return classes


def window_classes(
    collections: Sequence[SuffixCollection], spill_dir: str
) -> Iterator[np.ndarray]:
    """Sort the suffixes of each collection and yield its `window_classes`.

    All collections must share the same data buffer. `spill_dir` is the URI of a directory for the
    files written between rounds, each of which is deleted once it has been read.
    """
    data = collections[0].data
    window = collections[0].window
    dtype = np.min_scalar_type(max(int(data.max()) + 1, window))

    def read_arrays(source: pa.NativeFile, collection: SuffixCollection) -> np.ndarray:
        buffer = source.read_buffer(2 * collection.size * dtype.itemsize)
        return np.frombuffer(buffer, dtype).reshape(2, -1)

    with _RoundFiles(spill_dir) as files:
        with files.next_round() as (_, sink):
            for collection in collections:
                sink.write(np.full((2, collection.size), _NOTHING, dtype))
        for column in reversed(range(max(c.lengths.max() for c in collections))):
            with files.next_round() as (source, sink):
                for collection in collections:
                    sink.write(
                        collection.insert_column(
                            column, read_arrays(source, collection)
                        )
                    )
        with files.next_round() as (source, _):
            for collection in collections:
                yield collection.window_classes(read_arrays(source, collection))


class _RoundFiles:
    """Per-round spill files, uniquely named so a task never sees files from another attempt."""

    def __init__(self, spill_dir: str):
        self._system, self._folder = FileSystem.from_uri(spill_dir)
        self._made: list[str] = []

    def __enter__(self) -> "_RoundFiles":
        return self

    def __exit__(self, *_) -> None:
        for path in self._made:
            self._system.delete_file(path)

    @contextmanager
    def next_round(self) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        """Open the previous round's file for reading and a new file for writing."""
        fs, paths = self._system, self._made
        path = f"{self._folder}/suffixes-{uuid.uuid4().hex}"
        source = fs.open_input_stream(paths[0]) if paths else pa.BufferReader(b"")
        with source, fs.open_output_stream(path) as sink:
            paths.append(path)
            yield source, sink
        if len(paths) > 1:
            fs.delete_file(paths.pop(0))
