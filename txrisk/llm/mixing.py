"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source has a target word count. Every document is included once for each full epoch of the
source that fits in the target. The remainder is a fixed-size sample without replacement: documents
are ranked by their random odds divided by their inclusion odds, and selected in that order.

Only built-in Spark functions are used. The ranking is range-partitioned, so a source of any size
is spread across all tasks. Random numbers are derived from hashes, so sampling is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.corpus import column, deduplicate_by_key, working_tables
from txrisk.llm.words import WORD_PATTERN
from txrisk.operators.running import with_running_totals
from txrisk.skew import broadcast_if_small, join_by_key
from txrisk.sources.workspace import materialize

# Null-safe join key: null is treated as a source of its own.
_SOURCE_KEY = "coalesce(concat('+', string(source)), '') AS source_key"


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = deduplicate_by_key(docs).select("source").distinct()
    with_constants = sources.withColumns({"all": F.lit(0), "one": F.lit(1)})
    numbered = with_running_totals(
        with_constants, ["all"], [F.asc_nulls_last("source")], ["one"]
    )
    weight = F.lit([float(value) for value in cycle])[
        (F.col("running_one") - 1) % len(cycle)
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    length_preference: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of `total_share` of all words is split between sources by `weights` (`source`,
    `weight`). Each target is capped at `max_copies` times the source size, and any excess is
    redistributed to the other sources. Null counts as a source, and sources without a positive
    weight get nothing. Within a source, inclusion odds are proportional to the word count raised
    to `length_preference`; 0 gives uniform sampling. Each sample is within half a document of its
    target. Texts without words are never selected, and ties go to the smaller id.

    Returns `doc_id`, `source`, `size`, `source_size`, `target` (all in words) and `copies`. See
    `txrisk.llm` for invalid row handling.
    """
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    size = F.col("size")
    source_size = F.col("source_size")
    target = F.col("target")
    with working_tables(docs.sparkSession) as persist:
        doc_sizes = deduplicate_by_key(docs).select(
            "doc_id", "source", n_words.alias("size")
        )
        doc_sizes = materialize(doc_sizes).selectExpr("*", _SOURCE_KEY)
        targets = materialize(
            _compute_source_targets(doc_sizes, weights, total_share, max_copies)
        )

        epochs = F.coalesce(F.try_divide(target, source_size), F.lit(0.0))
        full_epochs = F.floor(epochs)
        inclusion_odds = _odds(epochs - full_epochs) * F.pow(size, length_preference)
        rank = F.try_divide(_odds(_uniform(seed)), inclusion_odds)
        ranked = join_by_key(doc_sizes, targets, ["source_key"], spread_by=["doc_id"])
        ranked = ranked.withColumn("rank", rank)
        cumulative = with_running_totals(
            ranked, ["source_key"], ["rank", "doc_id"], ["size"]
        )

        is_sampled = (
            F.col("running_size") - size / 2 < target - full_epochs * source_size
        )
        copies = (
            F.when(size > 0, full_epochs + is_sampled.cast("long"))
            .otherwise(0)
            .alias("copies")
        )
        return persist(
            cumulative.select("doc_id", "source", size, source_size, target, copies)
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per copy in the materialized `plan`, numbered from 1 in the `copy` column.

    An existing `copy` column is replaced. All other columns are passed through.
    """
    selected = broadcast_if_small(
        plan.filter("copies > 0").select("doc_id", "copies")
    ).alias("plan")
    joined = deduplicate_by_key(docs).alias("docs").join(selected, "doc_id")
    copy = F.explode(F.sequence(F.lit(1), F.col("plan.copies"))).alias("copy")
    passthrough_cols = [
        column(name, "docs") for name in docs.columns if name.lower() != "copy"
    ]
    return joined.select(*passthrough_cols, copy)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing excess to uncapped sources."""
    weights = weights.filter("weight > 0 AND NOT isnan(weight)").selectExpr(
        _SOURCE_KEY, "weight"
    )
    weights = weights.groupBy("source_key").agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = materialize(
        source_sizes.join(weights, "source_key", "left").fillna({"weight": 0.0})
    )

    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    scale, n_capped = 0.0, -1
    while True:
        is_capped = weight * scale > cap
        remaining = total_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        stats = sources.agg(
            next_scale.alias("level"), F.count_if(is_capped).alias("n_capped")
        ).first()
        if stats.level is None or stats.n_capped <= n_capped:
            return sources.withColumn("target", F.least(cap, weight * scale)).drop(
                "weight"
            )
        scale, n_capped = stats


def _uniform(seed: int) -> Column:
    """Return a uniform value in the open interval (0, 1), determined by `doc_id` and `seed`."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / 2.0**52


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)
