"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

The join partitions the shingle universe; see `segments` for why it has no false negatives.

1. A document with enough unique segments to cover its probe depth has no candidates. This
   prefilter eliminates most of a corpus without building an index.
2. The remaining documents are deduplicated exactly, keeping the lowest id. The number of shingles
   a text shares with any other gives an upper bound on the size of its partners (`reach`).
3. Segments and their one-deletion neighbours go into an inverted index. Each text looks up the
   lengths of the posting lists it could probe and selects the cheapest.
4. Each probe is first verified against one representative of its list (the hub), which connects
   a large cluster of near duplicates in linear time. All candidate pairs still in different
   components are then verified. Either text in a pair can find the other, so only the one in the
   smaller component probes: large clusters never probe, and nearby outliers have rare segments
   to cover their probe depth.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import list_bounds, sequence_ids, sequence_sums
from txrisk.llm.components import connected_components
from txrisk.llm.corpus import (
    map_texts,
    select_texts,
    total_bytes,
    exclude_docs,
    working_tables,
)
from txrisk.llm.overlap import verified_links
from txrisk.llm.segments import Partitioning, Sets, cheapest_depths
from txrisk.llm.sieve import Entries, find_duplicate_key_marks
from txrisk.llm.words import Words
from txrisk.sources.workspace import materialize

_BYTES_PER_SEGMENT = 12
_SET_COLUMNS = ("doc_id", "size", "reach")
_PROBE_SCHEMA = "doc_id long, size long, reach long, list long, hub long"
_POSTING_SCHEMA = (
    "doc_id long, size long, reach long, band int, depth int, segment int, signature long,"
    " is_whole boolean"
)

TileOf = Callable[[str], Column]


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Label each document with the lowest id in its connected component of similar texts.

    Each text is represented by its distinct shingles of `width` words, after ASCII lowercasing.
    A shorter text is a single shingle; a text without words has none and matches nothing. Two
    texts are linked when their Jaccard similarity is greater than or equal to `threshold`.

    Returns `doc_id`, `n_shingles` and `component_id`. See `txrisk.llm` for invalid row handling.
    """
    partitioning = Partitioning(threshold)
    with working_tables(docs.sparkSession) as persist:
        prefiltered = _prefilter_texts(select_texts(docs), partitioning, width)
        canonical, distinct = _deduplicate_exact(prefiltered)
        components = _components(
            _with_max_partner_size(distinct, partitioning, width), partitioning, width
        )
        canonical = canonical.join(
            components.toDF("first_copy", "component_id"), "first_copy", "left"
        )
        labels = _expand_to_duplicates(prefiltered, canonical)
        return persist(
            prefiltered.join(labels, "doc_id", "left").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("component_id", "first_copy", "doc_id").alias(
                    "component_id"
                ),
            )
        )


def similar_pairs(docs: DataFrame, threshold: float = 0.8, width: int = 5) -> DataFrame:
    """Return the edges of `near_duplicate_groups`: `doc_id`, a higher `other_id` and `similarity`.

    An exact duplicate is paired only with its canonical document, the first with the same words.
    All edges between distinct texts are returned, so n near duplicates can produce O(n^2) rows.
    """
    partitioning = Partitioning(threshold)
    with working_tables(docs.sparkSession) as persist:
        prefiltered = _prefilter_texts(select_texts(docs), partitioning, width)
        canonical, distinct = _deduplicate_exact(prefiltered)
        sets = _with_max_partner_size(distinct, partitioning, width)
        probes, entries = _probes_and_entries(sets, partitioning, width)
        singletons = sets.selectExpr(
            "*", "doc_id AS component_id", "doc_id AS standing"
        )
        probes, entries = _prune_probes_and_entries(probes, entries, singletons)
        get_candidates = partial(_posting_list_candidates, probes, entries)
        links = verified_links(
            singletons, entries, get_candidates, partitioning, width, every_link=True
        )
        near_pairs = links.selectExpr(
            "least(one, other)", "greatest(one, other)", "similarity"
        )
        duplicates = _expand_to_duplicates(prefiltered, canonical)
        exact_pairs = duplicates.filter("doc_id != first_copy").select(
            "first_copy", "doc_id", F.lit(1.0)
        )
        return persist(
            near_pairs.union(exact_pairs).toDF("doc_id", "other_id", "similarity")
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the lowest id in each group. Texts without words are always kept."""
    groups = near_duplicate_groups(docs, threshold, width)
    return exclude_docs(docs, groups.filter("component_id != doc_id"))


def _prefilter_texts(
    texts: DataFrame, partitioning: Partitioning, width: int
) -> DataFrame:
    """Return `doc_id` and set `size`, plus normalised `text` and `sha` for possible matches."""

    def tokenize(batch: pa.RecordBatch) -> Words:
        return Words.between_spaces(pc.ascii_lower(batch["text"]))

    def extract_segments(batch: pa.RecordBatch) -> Entries:
        segments = partitioning.cut(Sets.of(tokenize(batch), width))
        placement = sequence_ids(segments.bounds)[segments.is_filled]
        doc_ids = batch["doc_id"].to_numpy()[segments.owner]
        marks = segments.is_home.astype(np.int64)
        signatures = segments.whole[segments.is_filled].view(np.int64)
        return Entries(signatures, doc_ids[placement], marks[placement])

    def prefilter_batch(batch: pa.RecordBatch) -> dict:
        words = tokenize(batch)
        sets = Sets.of(words, width)
        segments = partitioning.cut(sets)
        mark_bounds = list_bounds(batch["marks"])
        n_shared_home = sequence_sums(batch["marks"].flatten().to_numpy(), mark_bounds)[
            segments.owner
        ]
        n_shared = np.where(
            segments.is_home,
            n_shared_home,
            np.diff(mark_bounds)[segments.owner] - n_shared_home,
        )
        n_unique = sequence_sums(segments.is_filled, segments.bounds) - n_shared

        size = sets.sizes[segments.owner]
        max_differences = partitioning.most_differences(
            size, partitioning.largest_met(size, segments)
        )
        may_match = np.zeros(len(batch), bool)
        may_match[segments.owner[n_unique <= max_differences]] = True
        text = pc.if_else(
            may_match, words.joined(np.repeat(may_match, words.counts)), None
        )
        return {"doc_id": batch["doc_id"], "size": sets.sizes, "text": text}

    with working_tables(texts.sparkSession) as persist:
        estimated_segments = total_bytes(texts) // _BYTES_PER_SEGMENT
        marks = materialize(
            find_duplicate_key_marks(texts, extract_segments, estimated_segments)
        )
        marked = texts.join(marks, "doc_id", "left")
        prefiltered = map_texts(
            marked, prefilter_batch, "doc_id long, size long, text string"
        )
        return persist(prefiltered.withColumn("sha", F.unhex(F.sha2("text", 256))))


def _deduplicate_exact(prefiltered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the canonical id (`first_copy`) for each `sha`, and the canonical documents' sets."""
    candidates = prefiltered.dropna(subset="sha")
    canonical = materialize(
        candidates.groupBy("sha").agg(F.min("doc_id").alias("first_copy"))
    )
    distinct = candidates.join(
        canonical.selectExpr("first_copy AS doc_id"), "doc_id"
    ).drop("sha")
    return canonical, distinct


def _expand_to_duplicates(prefiltered: DataFrame, canonical: DataFrame) -> DataFrame:
    """Join each `doc_id` that passed the prefilter to its row in `canonical` on `sha`."""
    return prefiltered.select("doc_id", "sha").join(canonical, "sha").drop("sha")


def _with_max_partner_size(
    sets: DataFrame, partitioning: Partitioning, width: int
) -> DataFrame:
    """Add `reach`, the maximum size of a matching set, and drop sets that cannot match."""

    def extract_shingles(batch: pa.RecordBatch) -> Entries:
        batch_sets = Sets.of(Words.between_spaces(batch["text"]), width)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), batch_sets.sizes)
        return Entries(
            batch_sets.shingles.view(np.int64), doc_ids, np.zeros_like(doc_ids)
        )

    num, den = partitioning.num, partitioning.den
    with working_tables(sets.sparkSession) as persist:
        sets = materialize(sets)
        shared = find_duplicate_key_marks(
            sets, extract_shingles, sets.agg(F.sum("size")).first()[0] or 0
        )
        max_pair_size = F.expr(f"bigint(size(marks)) * {num + den} DIV {num}").alias(
            "both_sizes"
        )
        return persist(
            sets.join(shared.select("doc_id", max_pair_size), "doc_id")
            .selectExpr("doc_id", "size", "both_sizes - size AS reach", "text")
            .filter(F.col("reach") * den >= F.col("size") * num)
        )


def _components(sets: DataFrame, partitioning: Partitioning, width: int) -> DataFrame:
    """Compute the `connected_components` of the similarity graph over `sets`."""

    def find_links(
        sets: DataFrame, targets: DataFrame, get_candidates: Callable
    ) -> DataFrame:
        return verified_links(sets, targets, get_candidates, partitioning, width).drop(
            "similarity"
        )

    probes, entries = _probes_and_entries(sets, partitioning, width)
    singletons = sets.withColumn("component_id", F.col("doc_id"))
    hubs = probes.selectExpr("hub AS doc_id")
    hub_components = connected_components(
        find_links(singletons, hubs, partial(_hub_candidates, probes))
    )

    # `standing` ranks components by size, breaking ties by id.
    component_sizes = materialize(hub_components.groupBy("component_id").count())
    ranked = materialize(
        sets.join(hub_components, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .join(component_sizes, "component_id", "left")
        .withColumn(
            "standing", F.struct(F.zeroifnull("count").alias("count"), "component_id")
        )
    )
    probes, entries = _prune_probes_and_entries(probes, entries, ranked)
    remaining_links = find_links(
        ranked, entries, partial(_posting_list_candidates, probes, entries)
    )
    return connected_components(hub_components.union(remaining_links))


def _probes_and_entries(
    sets: DataFrame, partitioning: Partitioning, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the posting lists (`list`) each `doc_id` probes, and the entries in those lists.

    Whole segments are keyed by their signature, and deletion variants by its bitwise complement.
    A list's `hub` is the text with the largest `reach`, which overlaps most with the others.
    """
    with working_tables(sets.sparkSession) as persist:
        build_postings = partial(_postings, partitioning, width)
        whole = materialize(
            map_texts(sets, partial(build_postings, True), _POSTING_SCHEMA)
        )
        deletions = map_texts(sets, partial(build_postings, False), _POSTING_SCHEMA)
        # Deletion variants only need to be matched against whole segments.
        signatures = materialize(whole.select("signature").distinct())
        postings = whole.unionByName(
            materialize(deletions.join(signatures, "signature"))
        )

        list_stats = postings.groupBy("signature").agg(
            F.expr("count_if(is_whole) AS n_whole"),
            F.expr("count_if(NOT is_whole) AS n_deleted"),
            F.expr("max(IF(is_whole, struct(reach, doc_id), NULL)).doc_id AS hub"),
        )
        shared = materialize(list_stats.filter("n_whole + n_deleted > 1"))
        probe_options = postings.join(shared, "signature").selectExpr(
            *postings.columns,
            "hub",
            "IF(is_whole, n_whole - 1, 0) AS first_cost",
            "IF(is_whole, n_deleted, n_whole) AS second_cost",
        )
        grouped = probe_options.groupBy("doc_id", "band")
        probes = persist(
            grouped.applyInArrow(
                lambda group: _cheapest_probes(partitioning, group), _PROBE_SCHEMA
            )
        )
        entries = postings.selectExpr(
            *_SET_COLUMNS, "IF(is_whole, signature, ~signature) AS list"
        )
        return probes, persist(
            entries.join(materialize(probes.select("list").distinct()), "list")
        )


def _postings(
    partitioning: Partitioning, width: int, whole: bool, batch: pa.RecordBatch
) -> dict:
    """Build signature postings for all segments, either `whole` or with one shingle deleted."""
    segments = partitioning.cut(Sets.of(Words.between_spaces(batch["text"]), width))
    size, reach = (batch[name].to_numpy()[segments.owner] for name in ("size", "reach"))
    max_partner_size = np.minimum(reach, partitioning.largest_met(size, segments))
    depth = partitioning.most_differences(size, max_partner_size) + 1

    slot = np.arange(len(segments.whole)) if whole else segments.slot
    signature = segments.whole if whole else segments.whole[slot] - segments.shingles
    placement = sequence_ids(segments.bounds)[slot]
    may_match = (max_partner_size >= partitioning.edges[segments.band])[placement]
    slot, placement = slot[may_match], placement[may_match]
    return {
        **{name: batch[name].take(segments.owner[placement]) for name in _SET_COLUMNS},
        "band": segments.band[placement],
        "depth": depth[placement],
        "segment": slot - segments.bounds[placement],
        "signature": signature[may_match].view(np.int64),
        "is_whole": np.full(len(slot), whole),
    }


def _cheapest_probes(partitioning: Partitioning, probe_options: pa.Table) -> pa.Table:
    """Select the cheapest posting lists for a set in one band, skipping any with no other entry."""
    segment, signature, is_whole, first_cost, second_cost = (
        probe_options[name].to_numpy()
        for name in ("segment", "signature", "is_whole", "first_cost", "second_cost")
    )
    n_segments = partitioning.n_segments(probe_options["band"][0].as_py())
    costs = (
        np.bincount(segment, cost, n_segments) for cost in (first_cost, second_cost)
    )
    depth = cheapest_depths(*costs, probe_options["depth"][0].as_py())[segment]
    exact_rows = np.flatnonzero((depth >= 1) & (first_cost > 0))
    deletion_rows = np.flatnonzero((depth == 2) & (second_cost > 0))
    list_keys = np.append(
        signature[exact_rows], np.where(is_whole, ~signature, signature)[deletion_rows]
    )
    selected = probe_options.select([*_SET_COLUMNS, "hub"]).take(
        np.append(exact_rows, deletion_rows)
    )
    return selected.add_column(len(_SET_COLUMNS), "list", pa.array(list_keys))


def _prune_probes_and_entries(
    probes: DataFrame, entries: DataFrame, sets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Keep probes whose list has an entry of higher rank (`standing`), along with those entries."""
    ranks = sets.select("doc_id", "standing")
    entries = materialize(entries.join(ranks, "doc_id"))
    max_ranks = materialize(
        entries.groupBy("list").agg(F.max("standing").alias("highest"))
    )
    probes = (
        probes.join(ranks, "doc_id")
        .join(max_ranks, "list")
        .filter("standing < highest")
    )
    probes = materialize(probes)
    min_ranks = materialize(
        probes.groupBy("list").agg(F.min("standing").alias("lowest"))
    )
    return probes, materialize(
        entries.join(min_ranks, "list").filter("standing > lowest")
    )


def _hub_candidates(probes: DataFrame, tile_of: TileOf) -> DataFrame:
    grouped = probes.filter("doc_id != hub").groupBy("doc_id", "size", tile_of("hub"))
    return grouped.agg(F.collect_set("hub").alias("candidates"))


def _posting_list_candidates(
    probes: DataFrame, entries: DataFrame, tile_of: TileOf
) -> DataFrame:
    """Collect the higher-ranked entries that pass the size filter, per probing text and tile."""

    def is_candidate(entry: Column) -> Column:
        size_in_range = (entry["size"] <= F.col("reach")) & (
            entry["reach"] >= F.col("size")
        )
        return size_in_range & (entry["standing"] > F.col("standing"))

    members = F.collect_list(F.struct(*_SET_COLUMNS, "standing")).alias("members")
    return (
        probes.join(entries.groupBy("list", tile_of("doc_id")).agg(members), "list")
        .withColumn("found", F.filter("members", is_candidate)["doc_id"])
        .filter(F.size("found") > 0)
        .groupBy("doc_id", "size", "tile")
        .agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("candidates"))
    )
