"""Deduplicate repeated word spans by compacting the corpus's De Bruijn graph.

Each window of k words is an edge from the node for its first k - 1 words (its tail) to the node for
its last k - 1 words (its head). A text is a walk through this graph, and a repeated span is a path
of edges that are traversed more than once.

1. Split texts into short walks by anchor, and discard the walks that cannot be duplicates.
2. If all walks for an anchor are identical, they have no branches and remain a single segment.
   Split all other walks into single-edge segments.
3. Join repeated segments at nodes with in-degree and out-degree 1 to form maximal non-branching
   paths (unitigs). Each unitig records its first occurrence in the corpus.
4. Report every later traversal of a unitig as a repeated span, and verify its words against those
   at its source position. On a hash collision, rebuild the graph with a different seed.

Even very frequent edges are counted by partial aggregation and joined against a single row each.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.anchors import Anchoring, UnitHashes
from txrisk.llm.arrays import (
    lengths_to_bounds,
    interval_mask,
    list_bounds,
    list_column,
    sequence_ids,
    ranges,
    sequence_sums,
    window_hashes,
)
from txrisk.llm.corpus import map_texts, select_texts, total_bytes, working_tables
from txrisk.llm.words import Words, text_bytes
from txrisk.sources.workspace import materialize

_SEEDS = range(3)
_BYTES_PER_WORD = 5

# Equal windows have equal anchors, so node hashes only need to be unique within an anchor.
# Across all the walks of a large corpus, some would collide under every seed.
_SEGMENT_KEY = ["anchor", "tail", "head", "length"]


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of `window` words that also starts earlier in the corpus.

    Occurrences are ordered by document ID and then by position, so the first copy of a duplicate
    text is kept. Words are split on ASCII whitespace. Windows are evaluated on the original input
    and never cross documents, so a text with fewer than `window` words has none removed.

    Returns `doc_id`, `n_words`, `n_removed` and `kept_text` (the remaining words joined by single
    spaces). See `txrisk.llm` for how invalid or duplicate rows are handled.
    """
    texts = select_texts(docs)
    span_list = F.collect_list(F.struct("start", "n_words")).alias("spans")
    spans = _verified_spans(texts, window).groupBy("doc_id").agg(span_list)
    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    return map_texts(texts.join(spans, "doc_id", "left"), _remove_spans, schema)


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Return the spans that `remove_repeated_words` removes, each with its first occurrence.

    In each row, the `n_words` words at zero-based offset `start` in `doc_id` match those at
    `source_start` in `source_id`. A span ends where the graph branches, so spans may overlap.
    """
    return _verified_spans(select_texts(docs), window)


def _verified_spans(texts: DataFrame, window: int) -> DataFrame:
    if window < 2:
        raise ValueError("a window has at least two words")
    for seed in _SEEDS:
        with working_tables(texts.sparkSession) as save_result:
            traversals = _segment_traversals(
                texts, Anchoring(window, max(1, window // 3)), seed
            )
            spans = save_result(
                _repeated_walks(traversals, _unitigs(traversals), window)
            )
        with working_tables(texts.sparkSession):
            if _spans_match_sources(spans, texts):
                return spans
    raise RuntimeError(
        "spans differ from their sources; did the documents change meanwhile?"
    )


def _word_units(texts: pa.Array, seed: int) -> UnitHashes:
    words = Words.between_spaces(texts)
    return UnitHashes(words.hashes(seed), words.bounds)


def _segment_traversals(texts: DataFrame, anchoring: Anchoring, seed: int) -> DataFrame:
    """Return each traversal (`doc_id`, `start`) of a possibly repeated `length`-edge segment."""

    def extract_walks(batch: pa.RecordBatch) -> dict:
        units = _word_units(batch["text"], seed)
        runs = anchoring.marked_runs(units, batch["marks"])
        nodes = window_hashes(units.hashes, anchoring.window - 1).view(np.int64)
        node_indices = ranges(units.bounds[runs.text] + runs.start, runs.length + 1)
        return {
            "doc_id": batch["doc_id"].take(runs.text),
            "start": runs.start,
            "anchor": runs.anchor,
            "loops": runs.loops,
            "nodes": list_column(
                lengths_to_bounds(runs.length + 1), nodes[node_indices]
            ),
        }

    with working_tables(texts.sparkSession) as save_result:
        n_words = total_bytes(texts) // _BYTES_PER_WORD
        marks = materialize(
            anchoring.shared_runs(texts, partial(_word_units, seed=seed), n_words)
        )
        schema = (
            "doc_id long, start long, anchor long, loops boolean, nodes array<long>"
        )
        walks = materialize(
            map_texts(texts.join(marks, "doc_id"), extract_walks, schema)
        )

        walk_hash = F.xxhash64("nodes")
        has_branches = (F.min(walk_hash) != F.max(walk_hash)) | F.bool_or("loops")
        anchors = (
            walks.groupBy("anchor")
            .agg(has_branches.alias("branches"))
            .filter("branches")
        )
        n_edges = F.size("nodes") - 1
        return save_result(
            walks.join(materialize(anchors), "anchor", "left")
            .withColumn("length", F.when(F.col("branches"), 1).otherwise(n_edges))
            .withColumn(
                "offset", F.explode(F.sequence(F.lit(0), n_edges - 1, "length"))
            )
            .selectExpr(
                "anchor",
                "nodes[offset] AS tail",
                "nodes[offset + length] AS head",
                "length",
                "doc_id",
                "start + offset AS start",
            )
        )


def _unitigs(traversals: DataFrame) -> DataFrame:
    """Return each repeated segment with its source position and its unitig's start in that source.

    Two segments are merged only if their first traversals are consecutive. A unitig is therefore
    a contiguous span of its source text, and a cycle is broken where it was first entered.
    """
    with working_tables(traversals.sparkSession) as save_result:
        first_occurrence = F.min(F.struct("doc_id", "start")).alias("first")
        segments = materialize(
            traversals.groupBy(_SEGMENT_KEY)
            .agg(first_occurrence, F.count("*").alias("n_walks"))
            .filter("n_walks > 1")
            .selectExpr(
                *_SEGMENT_KEY,
                "first.doc_id AS source_id",
                "first.start AS source_start"
            )
        )
        incoming = _non_branching_nodes(segments, "head", "source_start + length")
        outgoing = _non_branching_nodes(segments, "tail", "source_start")
        internal_nodes = incoming.join(outgoing, ["node", "source_id", "source_start"])
        unitig_start = F.when(F.col("node").isNull(), F.col("source_start"))
        source_window = Window.partitionBy("source_id").orderBy("source_start")
        return save_result(
            segments.join(internal_nodes, ["source_id", "source_start"], "left")
            .withColumn("unitig", F.max(unitig_start).over(source_window))
            .drop("node")
        )


def _non_branching_nodes(
    segments: DataFrame, end: str, position_expr: str
) -> DataFrame:
    """Return the nodes that are the `end` of exactly one segment, with their source positions."""
    return (
        segments.groupBy(F.col(end).alias("node"))
        .agg(
            F.count("*").alias("degree"),
            F.min("source_id").alias("source_id"),
            F.min(F.expr(position_expr)).alias("source_start"),
        )
        .filter("degree = 1")
        .drop("degree")
    )


def _repeated_walks(
    traversals: DataFrame, unitigs: DataFrame, window: int
) -> DataFrame:
    """Merge a text's consecutive traversals within a unitig, excluding its first occurrence."""
    cumulative_length = F.sum("length").over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    return (
        traversals.join(unitigs, _SEGMENT_KEY)
        .filter("doc_id != source_id OR start != source_start")
        .withColumn("skipped", F.col("start") + F.col("length") - cumulative_length)
        .groupBy(
            "doc_id", "skipped", "source_id", "unitig", F.expr("start - source_start")
        )
        .agg(
            F.min("start").alias("start"),
            (F.sum("length") + window - 1).alias("n_words"),
            F.min("source_start").alias("source_start"),
        )
        .select("doc_id", "start", "n_words", "source_id", "source_start")
    )


def _spans_match_sources(spans: DataFrame, texts: DataFrame) -> bool:
    """Check that every span's words have the same digest as those of its source span."""
    source_key = ["source_id", "source_start", "n_words"]
    originals = spans.selectExpr(
        "source_id AS doc_id", "source_start AS start", *source_key
    ).distinct()
    span_list = F.collect_list(F.struct("start", *source_key)).alias("spans")
    spans_by_doc = spans.unionByName(originals).groupBy("doc_id").agg(span_list)
    schema = "source_id long, source_start long, n_words long, digest long"
    digests = map_texts(texts.join(spans_by_doc, "doc_id"), _digest_spans, schema)
    has_mismatch = (F.min("digest") != F.max("digest")).alias("differ")
    return digests.groupBy(source_key).agg(has_mismatch).filter("differ").isEmpty()


def _word_intervals(words: Words, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    flat_spans = spans.flatten()
    starts = (
        words.bounds[sequence_ids(list_bounds(spans))]
        + flat_spans.field("start").to_numpy()
    )
    return starts, starts + flat_spans.field("n_words").to_numpy()


def _digest_spans(batch: pa.RecordBatch) -> dict:
    words = Words.between_spaces(batch["text"])
    starts, ends = _word_intervals(words, batch["spans"])
    joined = memoryview(text_bytes(words.joined())[0])
    # In `joined`, every word is followed by a space except the last word of each text.
    lengths = words.ends - words.starts
    padded_lengths = lengths + 1
    padded_lengths[words.bounds[1:] - 1] -= 1
    offsets = lengths_to_bounds(padded_lengths)
    intervals = zip(
        offsets[starts].tolist(), (offsets[ends - 1] + lengths[ends - 1]).tolist()
    )
    digests = (
        hashlib.blake2b(joined[a:b], digest_size=8).digest() for a, b in intervals
    )
    spans = batch["spans"].flatten()
    source_cols = {
        name: spans.field(name) for name in ("source_id", "source_start", "n_words")
    }
    return source_cols | {"digest": np.frombuffer(b"".join(digests), np.int64)}


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = Words.between_spaces(batch["text"])
    is_removed = interval_mask(
        len(words.starts), *_word_intervals(words, batch["spans"])
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": sequence_sums(is_removed, words.bounds),
        "kept_text": words.joined(~is_removed),
    }
