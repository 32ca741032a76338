"""Detect test set contamination in a corpus using word-level approximate matching.

An item that allows k edits is split into k + 1 pieces. The edits can affect at most k pieces, so
every match contains at least one piece unchanged. Candidates are found by looking up piece hashes,
and the words around each hit are verified with `edit_distance`.

The corpus is never shuffled. Items are sent to the tasks in blocks of bounded size, with one scan
of the corpus per block.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import (
    HashLookup,
    group_bounds,
    sequence_ids_at,
    ranges,
    window_hashes,
)
from txrisk.llm.corpus import (
    map_texts,
    sanitised_text,
    select_texts,
    total_bytes,
    exclude_docs,
)
from txrisk.llm.edit_distance import Pattern
from txrisk.llm.words import Words
from txrisk.sources.workspace import materialize


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Match documents against `items` (`item_id`, `text`), returning one row per matching pair.

    Matching ignores case and punctuation. A document matches if it contains a span whose
    word-level edit distance to the item is at most `error_rate` times the item's word count,
    rounded down. Items with fewer than `min_words` words, including null or empty ones, are too
    short to indicate contamination and never match. Duplicate rows in `items` count once, and a
    null `item_id` is treated as a valid ID.

    Returns `doc_id`, `item_id`, the minimum `distance` and `end_word`, the exclusive end offset in
    words of the first span at that distance. See `txrisk.llm` for how invalid or duplicate
    documents are handled.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    texts = select_texts(docs)
    items = materialize(items.select("item_id", sanitised_text()).distinct())
    n_blocks = 1 + total_bytes(items) // block_bytes
    item_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {id_type}, distance int, end_word long"

    def search_block(block_id: int) -> DataFrame:
        index = _PieceIndex(
            items.filter(item_block == block_id).toArrow(), error_rate, min_words
        )
        return materialize(map_texts(texts, index.search, schema))

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def contamination_report(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return each document's `contaminated` flag, matching `item_ids` and minimum edit distance."""
    matches = (
        find_test_items(docs, items, **options)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.min("distance").alias("least_distance"),
        )
    )
    doc_ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(matches, "doc_id", "left").select(
        "doc_id",
        F.col("least_distance").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "least_distance",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the documents in which `find_test_items` finds a match."""
    return exclude_docs(docs, find_test_items(docs, items, **options))


class _PieceIndex:
    """Index of the pieces in a block of test items, sorted by hash."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        self.item_ids = items["item_id"].combine_chunks()
        self.words = Words.normalised(items["text"].combine_chunks())
        self.sizes = self.words.counts
        numerator, denominator = (
            Fraction(error_rate).limit_denominator(10_000).as_integer_ratio()
        )
        self.budgets = self.sizes * numerator // denominator

        n_pieces = np.where(self.sizes >= max(min_words, 1), self.budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
        piece_idx = ranges(0, n_pieces)
        offsets = piece_idx * self.sizes[item_idx] // n_pieces[item_idx]
        lengths = (piece_idx + 1) * self.sizes[item_idx] // n_pieces[item_idx] - offsets
        self.piece_lengths = np.unique(lengths).tolist()
        starts = self.words.bounds[item_idx] + offsets
        word_hashes = self.words.hashes()
        hashes = np.zeros(len(item_idx), np.uint64)
        for length in self.piece_lengths:
            mask = lengths == length
            hashes[mask] = window_hashes(word_hashes, length)[starts[mask]]

        order = np.argsort(hashes)
        self.piece_items = item_idx[order]
        self.piece_offsets = offsets[order]
        self.lookup = HashLookup(hashes)
        self.same_hash = group_bounds(hashes[order])

    def search(self, batch: pa.RecordBatch) -> dict:
        words = Words.normalised(batch["text"])
        matches = []
        for (text_idx, item_idx), starts in self._implied_starts(words).items():
            pattern = Pattern(
                self.words.between(*self.words.bounds[item_idx : item_idx + 2])
            )
            text_start, text_end = words.bounds[text_idx : text_idx + 2]
            results = []
            for start, end in self._regions(item_idx, sorted(starts)):
                start = max(start, text_start)
                distance, length = pattern.closest(
                    words.between(start, min(end, text_end))
                )
                results.append((distance, start + length - text_start))
            if min(results)[0] <= self.budgets[item_idx]:
                matches.append((text_idx, item_idx, *min(results)))
        text_idx, item_idx, distance, end_word = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )
        return {
            "doc_id": batch["doc_id"].take(text_idx),
            "item_id": self.item_ids.take(item_idx),
            "distance": distance,
            "end_word": end_word,
        }

    def _implied_starts(self, words: Words) -> dict[tuple[int, int], set[int]]:
        """Map (text, item) to the item starts implied by exact piece hits, assuming no indels."""
        starts, hashes = defaultdict(set), words.hashes()
        for length in self.piece_lengths:
            positions, slots = self.lookup.find(window_hashes(hashes, length))
            n_pieces = self.same_hash[slots + 1] - self.same_hash[slots]
            pieces = ranges(self.same_hash[slots], n_pieces)
            positions = np.repeat(positions, n_pieces)
            pairs = zip(
                sequence_ids_at(words.bounds, positions).tolist(),
                self.piece_items[pieces],
            )
            for pair, start in zip(
                pairs, (positions - self.piece_offsets[pieces]).tolist()
            ):
                starts[pair].add(start)
        return starts

    def _regions(self, item_idx: int, starts: list[int]) -> Iterator[tuple[int, int]]:
        """Yield disjoint word intervals that cover every match around the sorted `starts`."""
        before = self.budgets[item_idx]
        after = self.sizes[item_idx] + self.budgets[item_idx]
        first_start = starts[0]
        for start, next_start in pairwise(starts):
            if next_start - before > start + after:
                yield first_start - before, start + after
                first_start = next_start
        yield first_start - before, starts[-1] + after
