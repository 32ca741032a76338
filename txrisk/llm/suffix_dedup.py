"""Exact byte-level substring deduplication using suffix sorting.

A single suffix array over the corpus would need one iteration per byte of its longest text. Instead,
texts are split by anchor into short overlapping fragments, so that identical substrings always fall
in fragments with the same anchor. Spark partitions the fragments by anchor, and each task sorts
their suffixes with `column_bwt`. Among suffixes with a long enough common prefix, the earliest is
the first occurrence and the rest are duplicates. Hashes are only used for partitioning; equality is
checked on the bytes.

Identical fragments are deduplicated before the shuffle, keeping the earliest. If an anchor is still
skewed, as with a common footer, its fragments are split again using a longer anchor.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.anchors import Anchoring, Runs, UnitHashes
from txrisk.llm.arrays import (
    lengths_to_bounds,
    interval_mask,
    group_bounds,
    splitmix64,
    sequence_ids,
    ranges,
    mask_to_intervals,
)
from txrisk.llm.column_bwt import SuffixCollection, window_classes
from txrisk.llm.corpus import map_texts, select_texts, total_bytes, working_tables
from txrisk.llm.words import binary_column, text_bytes
from txrisk.skew import broadcast_if_small
from txrisk.sources import filesystem
from txrisk.sources.workspace import materialize, get_checkpoint_dir

# Target number of fragments per suffix sort and per file.
COLLECTION_FRAGMENTS = 2_000
FILE_FRAGMENTS = 50_000

_FRAGMENT_SCHEMA = "anchor long, text binary, loops boolean, doc_id long, start long"
_BYTE_HASHES = splitmix64(np.arange(256))


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, skew_threshold: int = 1_000
) -> DataFrame:
    """Remove every substring of `window` UTF-8 bytes that also occurs earlier in the corpus.

    An occurrence is earlier if it has a smaller document id, or a smaller offset in the same
    document, where the two may overlap. The first of several identical texts is therefore kept.
    Substrings are matched against the original input and never span documents; empty texts and
    texts shorter than `window` are unchanged. Anchors with more than `skew_threshold` distinct
    fragments are split, which does not affect the result.

    Returns `doc_id`, `n_bytes`, `removed` (the maximal removed intervals, as `start` and `end`) and
    `kept` (the remaining bytes). `kept` is binary because a removal may split a multi-byte
    character. Invalid rows are handled as described in `txrisk.llm`. The shared checkpoint
    directory must be accessible to Arrow on the executors.
    """
    if window < 1:
        raise ValueError("a window has at least one byte")
    texts = select_texts(docs)
    anchoring = Anchoring(window, max(1, window // 3))
    with working_tables(docs.sparkSession) as persist_result:
        marks = persist_result(
            anchoring.shared_runs(texts, _byte_units, total_bytes(texts))
        )
        extract_fragments = partial(_marked_fragments, anchoring)
        fragments = map_texts(
            texts.join(marks, "doc_id"), extract_fragments, _FRAGMENT_SCHEMA
        )
        intervals = F.collect_list(F.struct("start", "end")).alias("fresh")
        first_occurrences = persist_result(
            _first_occurrence_windows(fragments, window, skew_threshold)
            .groupBy("doc_id")
            .agg(intervals)
        )
    annotated = texts.join(marks, "doc_id", "left").join(
        first_occurrences, "doc_id", "left"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_texts(annotated, partial(_remove_repeats, anchoring), schema)


def _first_occurrence_windows(
    fragments: DataFrame, window: int, skew_threshold: int
) -> DataFrame:
    """Return the start offsets of first-occurrence windows in `fragments`, as intervals."""
    spark = fragments.sparkSession
    checkpoint_uri = filesystem.get_qualified_uri(spark, get_checkpoint_dir(spark))
    unskewed_parts = []
    distinct = _deduplicate_fragments(fragments)
    for anchor_width in (window - window // 5, window):
        anchor_counts = distinct.groupBy("anchor").count()
        skewed_anchors = materialize(
            anchor_counts.filter(F.col("count") > skew_threshold).select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        skewed_anchors = broadcast_if_small(skewed_anchors)
        unskewed_parts.append(distinct.join(skewed_anchors, "anchor", "left_anti"))
        refine = partial(_refine_fragments, Anchoring(window, anchor_width))
        refined = map_texts(
            distinct.join(skewed_anchors, "anchor", "left_semi"),
            refine,
            _FRAGMENT_SCHEMA,
        )
        distinct = _deduplicate_fragments(refined)

    def sort_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_anchor(batches):
            yield from _find_first_occurrences(batch, window, checkpoint_uri)

    partitioned = reduce(DataFrame.unionByName, unskewed_parts, distinct).repartition(
        "anchor"
    )
    schema = "doc_id long, start long, end long"
    return partitioned.sortWithinPartitions("anchor").mapInArrow(sort_suffixes, schema)


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("doc_id", "start", "loops")).alias("earliest")
    distinct = fragments.groupBy("anchor", "text").agg(earliest)
    return materialize(distinct.select("anchor", "text", "earliest.*"))


def _byte_units(texts: pa.Array) -> UnitHashes:
    data, bounds = text_bytes(texts)
    return UnitHashes(_BYTE_HASHES.take(data), bounds)


def _marked_fragments(anchoring: Anchoring, batch: pa.RecordBatch) -> dict:
    runs = anchoring.marked_runs(_byte_units(batch["text"]), batch["marks"])
    return _fragments(batch, runs, anchoring.window) | {"start": runs.start}


def _refine_fragments(anchoring: Anchoring, batch: pa.RecordBatch) -> dict:
    runs = anchoring.runs(_byte_units(batch["text"]))
    start = batch["start"].to_numpy()[runs.text] + runs.start
    return _fragments(batch, runs, anchoring.window) | {"start": start}


def _fragments(batch: pa.RecordBatch, runs: Runs, window: int) -> dict:
    data, bounds = text_bytes(batch["text"])
    sizes = runs.length + window - 1
    fragment_bytes = data[ranges(bounds[runs.text] + runs.start, sizes)]
    return {
        "anchor": runs.anchor,
        "text": binary_column(fragment_bytes, lengths_to_bounds(sizes)),
        "loops": runs.loops,
        "doc_id": batch["doc_id"].take(runs.text),
    }


def _batch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted fragments to about `FILE_FRAGMENTS` rows, keeping each anchor in one batch."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= FILE_FRAGMENTS:
            merged = pa.concat_batches(buffer)
            last_anchor_start = group_bounds(merged["anchor"].to_numpy())[-2]
            buffer = [merged.slice(last_anchor_start)]
            yield merged.slice(0, last_anchor_start)
    if buffer:
        yield pa.concat_batches(buffer)


def _find_first_occurrences(
    fragments: pa.RecordBatch, window: int, checkpoint_uri: str
) -> Iterator[pa.RecordBatch]:
    data, bounds = text_bytes(fragments["text"])
    doc_ids = fragments["doc_id"].to_numpy()
    starts = fragments["start"].to_numpy()
    sizes = np.diff(bounds)
    n_windows = sizes - window + 1

    def build_intervals(
        fragment_ids: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": doc_ids[fragment_ids],
                "start": offsets,
                "end": offsets + lengths,
            }
        )

    anchor_bounds = group_bounds(fragments["anchor"].to_numpy())
    anchor_ids = sequence_ids(anchor_bounds)
    may_have_duplicates = (np.diff(anchor_bounds)[anchor_ids] > 1) | np.asarray(
        fragments["loops"]
    )
    singletons, candidates = np.flatnonzero(~may_have_duplicates), np.flatnonzero(
        may_have_duplicates
    )
    yield build_intervals(singletons, starts[singletons], n_windows[singletons])
    if not len(candidates):
        return

    # Sort each collection in corpus order, so the first of any identical windows is the earliest.
    collection_ids = (
        np.searchsorted(anchor_ids[candidates], anchor_ids[candidates])
        // COLLECTION_FRAGMENTS
    )
    candidates = candidates[
        np.lexsort((starts[candidates], doc_ids[candidates], collection_ids))
    ]
    groups = [
        candidates[start:end] for start, end in pairwise(group_bounds(collection_ids))
    ]
    collections = [
        SuffixCollection(data, bounds[group], sizes[group], window) for group in groups
    ]
    for classes, group in zip(
        window_classes(collections, checkpoint_uri), groups, strict=True
    ):
        first_indices = np.sort(np.unique(classes, return_index=True)[1])
        fragment_ids = np.repeat(group, n_windows[group])[first_indices]
        offsets = ranges(starts[group], n_windows[group])[first_indices]
        run_bounds = group_bounds(
            fragment_ids, first_indices - np.arange(len(first_indices))
        )
        yield build_intervals(
            fragment_ids[run_bounds[:-1]], offsets[run_bounds[:-1]], np.diff(run_bounds)
        )


def _remove_repeats(anchoring: Anchoring, batch: pa.RecordBatch) -> dict:
    """Remove the bytes of every marked window that is not a first occurrence."""
    data, bounds = text_bytes(batch["text"])
    keep_mask = np.ones(len(data), bool)
    removed = [[] for _ in range(len(batch))]
    n_kept = np.diff(bounds)
    for row in np.flatnonzero(batch["marks"].is_valid()):
        size = n_kept[row]
        starts, lengths = anchoring.read_marks(batch["marks"][row].values.to_numpy())
        is_duplicate = interval_mask(size, starts, starts + lengths)
        if first_occurrences := batch["fresh"][row].values:
            is_duplicate &= ~interval_mask(
                size, *(field.to_numpy() for field in first_occurrences.flatten())
            )
        duplicate_starts, duplicate_ends = mask_to_intervals(is_duplicate)
        if len(duplicate_starts):
            remove_mask = interval_mask(
                size, duplicate_starts, duplicate_ends + anchoring.window - 1
            )
            keep_mask[bounds[row] : bounds[row + 1]] = ~remove_mask
            removed[row] = list(zip(*mask_to_intervals(remove_mask)))
            n_kept[row] -= np.count_nonzero(remove_mask)
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(bounds),
        "removed": removed,
        "kept": binary_column(data[keep_mask], lengths_to_bounds(n_kept)),
    }
