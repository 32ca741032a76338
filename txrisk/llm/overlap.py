"""Verify candidate pairs on their exact shingles, without creating a row for each pair.

Texts that can be candidates (targets) are hash-partitioned into tiles of bounded size. A text with
candidates (a query) is sent once to each tile containing any of them, with their ids in an array.
A tile with many queries is salted and replicated per salt (`share`), bounding the work per task.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import (
    lengths_to_bounds,
    change_mask,
    list_bounds,
    sequence_ids,
    ranges,
    sequence_sums,
)
from txrisk.llm.segments import Partitioning, Sets
from txrisk.sources.workspace import materialize

TILE_SHINGLES = 50_000
VISITING_SHINGLES = 200_000

_LINK_TYPE = pa.struct(
    {"one": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
)


def verified_links(
    sets: DataFrame,
    targets: DataFrame,
    get_candidates: Callable[[Callable[[str], Column]], DataFrame],
    partitioning: Partitioning,
    width: int,
    every_link: bool = False,
) -> DataFrame:
    """Return the component ids (`one`, `other`) and `similarity` of pairs that meet the threshold.

    `sets` has `doc_id`, `size`, `component_id` and `text`, with words separated by single spaces.
    `targets` has the `doc_id`s that can be candidates. `get_candidates` takes a function mapping
    an id column to its `tile`, and returns each query's `doc_id` and `size` with a `tile` and its
    `candidates` in that tile. Already connected pairs are skipped unless `every_link` is set.
    """
    sets = sets.select("doc_id", "size", "component_id", "text")
    target_sets = materialize(sets.join(targets.select("doc_id").distinct(), "doc_id"))
    n_tiles = 1 + (target_sets.agg(F.sum("size")).first()[0] or 0) // TILE_SHINGLES

    def assign_tile(id_col: str) -> Column:
        return F.pmod(F.xxhash64(id_col), F.lit(n_tiles)).alias("tile")

    candidates = materialize(get_candidates(assign_tile))
    n_salts = F.ceil(F.sum("size") / VISITING_SHINGLES).alias("n_shares")
    salt_counts = materialize(candidates.groupBy("tile").agg(n_salts))
    salted_queries = (
        candidates.join(salt_counts, "tile")
        .withColumn("share", F.pmod(F.xxhash64("doc_id", "tile"), "n_shares"))
        .join(sets.drop("size"), "doc_id")
    )
    replicated_targets = (
        target_sets.select("*", assign_tile("doc_id"))
        .join(salt_counts, "tile")
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)))
    )
    grouped = salted_queries.unionByName(
        replicated_targets, allowMissingColumns=True
    ).groupBy("tile", "share")
    return grouped.applyInArrow(
        lambda group: _links_in_cell(group, partitioning, width, every_link),
        "one long, other long, similarity double",
    )


def _links_in_cell(
    group: pa.Table, partitioning: Partitioning, width: int, every_link: bool
) -> pa.Table:
    sets = _encode_shingles(group["text"].combine_chunks(), width)
    sizes = sets.sizes
    doc_ids = group["doc_id"].to_numpy()
    candidates = group["candidates"].combine_chunks()
    initial_component = group["component_id"].to_numpy()
    target_rows = np.flatnonzero(candidates.is_null())
    target_rows = target_rows[np.argsort(doc_ids[target_rows])]
    candidate_rows = target_rows[
        np.searchsorted(doc_ids[target_rows], candidates.flatten().to_numpy())
    ]
    candidate_bounds = list_bounds(candidates)

    links, component = [], initial_component.copy()
    in_query = np.zeros(len(sets.shingles), bool)
    for query in np.flatnonzero(candidates.is_valid()):
        targets = candidate_rows[candidate_bounds[query] : candidate_bounds[query + 1]]
        targets = targets[component[targets] != component[query]]
        query_shingles = sets.shingles[sets.bounds[query] : sets.bounds[query + 1]]
        in_query[query_shingles] = True
        is_common = in_query[
            sets.shingles[ranges(sets.bounds[targets], sizes[targets])]
        ]
        in_query[query_shingles] = False
        overlaps = sequence_sums(is_common, lengths_to_bounds(sizes[targets]))
        similarities = overlaps / (sizes[query] + sizes[targets] - overlaps)
        matches = np.flatnonzero(
            partitioning.are_similar(overlaps, sizes[query], sizes[targets])
        )
        if len(matches) and not every_link:
            matched_components, first_idx = np.unique(
                component[targets[matches]], return_index=True
            )
            component[np.isin(component, matched_components)] = component[query]
            matches = matches[first_idx]
        links += [
            (initial_component[query], initial_component[targets[i]], similarities[i])
            for i in matches
        ]
    return pa.Table.from_struct_array(pa.array(links, _LINK_TYPE))


def _encode_shingles(texts: pa.Array, width: int) -> Sets:
    """Build the shingle sets of `texts`, using dictionary encoding to avoid hash collisions."""
    words = pc.split_pattern(texts, " ")
    counts = np.diff(list_bounds(words))
    padded_bounds = lengths_to_bounds(np.maximum(counts, width))
    word_ids = np.full(padded_bounds[-1], -1, np.int32)
    word_ids[ranges(padded_bounds[:-1], counts)] = (
        words.flatten().dictionary_encode().indices.to_numpy()
    )

    n_windows = np.maximum(counts - width + 1, 1)
    windows = np.lib.stride_tricks.sliding_window_view(word_ids, width)
    windows = windows[ranges(padded_bounds[:-1], n_windows)]
    rows = pa.Array.from_buffers(
        pa.binary(4 * width), len(windows), [None, pa.py_buffer(windows)]
    )
    shingles = rows.dictionary_encode().indices.to_numpy()
    packed = np.sort(sequence_ids(lengths_to_bounds(n_windows)) << 32 | shingles)
    packed = packed[change_mask(packed)]
    return Sets(
        packed & 0xFFFFFFFF, np.searchsorted(packed >> 32, np.arange(len(texts) + 1))
    )
