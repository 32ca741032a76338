"""Threshold-independent metrics for how well scores rank frauds above genuine payments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import clock, metrics
from txrisk.functions.numbers import percent
from txrisk.operators.evaluation import fill_missing_versions
from txrisk.operators.running import with_running_totals
from txrisk.operators.scoring import (
    ModelVersions,
    compute_margins_by_version,
    filter_labeled_scorable,
)
from txrisk.operators.trailing import with_hourly_totals
from txrisk.settings import FeatureWindows
from txrisk.skew import join_by_key
from txrisk.sources.workspace import materialize

# Bins per unit of log(1 + |margin|). A double's log never exceeds 710, which bounds the bin count.
_BINS_PER_UNIT = 2048


def compute_roc_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `frauds` and `genuine` counts for each key and distinct `margin`.

    The `running_` columns count the key's rows at or above the margin, and the `total_` columns
    count all of its rows.
    """
    margin_counts = scored.groupBy(*keys, "margin").agg(*metrics.class_counts())
    return with_running_totals(
        margin_counts, keys, [F.desc("margin")], ["frauds", "genuine"]
    )


def compute_ranking_metrics(df: DataFrame, versions: ModelVersions) -> DataFrame:
    """Compute the exact ROC AUC and average precision of each model version."""
    curve = compute_roc_curve(
        compute_margins_by_version(filter_labeled_scorable(df), versions, "tx_fraud"),
        ["model_version"],
    )
    precision = F.expr("running_frauds / (running_frauds + running_genuine)")
    average_precision = F.try_divide(
        F.sum(precision * F.col("frauds")), F.sum("frauds")
    )
    version_metrics = curve.groupBy("model_version").agg(
        *_count_aggregates(),
        _roc_auc().alias("roc_auc"),
        average_precision.alias("average_precision"),
    )
    return fill_missing_versions(version_metrics, versions).fillna(
        0, ["n_rows", "n_frauds"]
    )


def find_thresholds_for_budgets(
    df: DataFrame, versions: ModelVersions, per_mille: Sequence[int] = (1, 10, 50)
) -> DataFrame:
    """Find each version's lowest margin threshold within each false positive rate budget."""
    curve = compute_roc_curve(
        compute_margins_by_version(filter_labeled_scorable(df), versions, "tx_fraud"),
        ["model_version"],
    )
    within_budget = F.expr("1000 * running_genuine <= budget_per_mille * total_genuine")

    def count_flagged(count_col: str) -> Column:
        return F.coalesce(F.max(F.when(within_budget, F.col(count_col))), F.lit(0))

    budget = F.explode(F.lit(list(per_mille))).alias("budget_per_mille")
    # Add a null placeholder row per version so it is reported even when there are no usable rows.
    padded = curve.unionByName(fill_missing_versions(curve.limit(0), versions))
    return (
        padded.select("*", budget)
        .groupBy("model_version", "budget_per_mille")
        .agg(
            F.min(F.when(within_budget, F.col("margin"))).alias("cut_margin"),
            count_flagged("running_frauds").alias("true_positives"),
            count_flagged("running_genuine").alias("false_positives"),
            percent(count_flagged("running_frauds"), F.max("total_frauds")).alias(
                "recall_pct"
            ),
        )
    )


def compute_weekly_auc(
    df: DataFrame, versions: ModelVersions, tolerance: float = 0.002
) -> DataFrame:
    """Estimate each version's weekly ROC AUC to within `tolerance` of the exact value.

    A single scan builds a fine-grained histogram of margins. Only (fraud, genuine) pairs in the
    same bin have an ambiguous order, so counting them from the histogram bounds the error. Weeks
    whose error could exceed the tolerance fall back to the exact computation.
    """
    keys = ["model_version", "week_start"]
    scored = compute_margins_by_version(
        filter_labeled_scorable(df),
        versions,
        clock.week_start("ts").alias("week_start"),
        "tx_fraud",
    )
    log_margin = F.signum("margin") * F.log1p(F.abs("margin"))
    margin_bin = F.floor(log_margin * _BINS_PER_UNIT).alias("bin")
    has_mixed_margins = (F.min("margin") < F.max("margin")).alias("mixed")
    bin_window = Window.partitionBy(*keys).orderBy(F.desc("bin"))
    ambiguous_pairs = F.sum(F.expr("IF(mixed, double(frauds) * genuine, 0)"))
    estimates = materialize(
        scored.groupBy(*keys, margin_bin)
        .agg(*metrics.class_counts(), has_mixed_margins)
        .withColumn("running_frauds", F.sum("frauds").over(bin_window))
        .groupBy(*keys)
        .agg(
            *_count_aggregates(),
            _roc_auc().alias("approx_auc"),
            (ambiguous_pairs / 2 > tolerance * _pair_count()).alias("loose"),
        )
    )
    within_tolerance = estimates.filter("NOT loose").drop("loose")
    needs_exact = estimates.filter("loose")
    if needs_exact.isEmpty():
        return within_tolerance
    to_recompute = join_by_key(
        scored, needs_exact.select(*keys), keys, "left_semi", spread_by=["margin"]
    )
    exact = (
        compute_roc_curve(to_recompute, keys)
        .groupBy(*keys)
        .agg(*_count_aggregates(), _roc_auc().alias("approx_auc"))
    )
    return within_tolerance.unionByName(exact)


def compute_auc_by_label_delay(
    payments: DataFrame, delays: Sequence[int] = (1, 3, 7, 14), window_days: int = 7
) -> DataFrame:
    """Compute the exact ROC AUC of terminal risk alone for each simulated label delay in `delays`.

    This measures the benefit of getting labels sooner. `payments` is a materialized, cleaned table
    with a `ts` column. All delays are computed in a single window pass over it.
    """
    spans = {
        delay: FeatureWindows((window_days,), delay).terminal_hours[window_days]
        for delay in delays
    }
    totals = with_hourly_totals(payments, payments, ["terminal_id"], "tx_fraud", spans)
    risk_structs = ", ".join(
        f"struct({d} AS delay_days, IF(n_{d} > 0, sum_{d} / n_{d}, 0D) AS margin)"
        for d in delays
    )
    scored = totals.filter(metrics.is_labelled()).selectExpr(
        "tx_fraud", f"inline(array({risk_structs}))"
    )
    curves = compute_roc_curve(scored, ["delay_days"])
    return curves.groupBy("delay_days").agg(
        *_count_aggregates(), _roc_auc().alias("roc_auc")
    )


def _count_aggregates() -> list[Column]:
    return [
        F.expr("sum(frauds + genuine) AS n_rows"),
        F.sum("frauds").alias("n_frauds"),
    ]


def _pair_count() -> Column:
    # Cast to double: the pair count overflows 64 bits long before the row count does.
    return F.sum("frauds").cast("double") * F.sum("genuine")


def _roc_auc() -> Column:
    """Return the fraction of (fraud, genuine) pairs ranked correctly, counting ties as half."""
    return F.try_divide(
        F.expr("sum(genuine * (running_frauds - frauds / 2))"), _pair_count()
    )
