"""Feature table statistics: summaries, correlations, rule checks, drift and serving skew."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import clock, metrics
from txrisk.functions.numbers import all_true_names, finite_or_null, percent
from txrisk.operators.running import with_running_totals
from txrisk.operators.scoring import is_scorable
from txrisk.schemas import FEATURES
from txrisk.settings import FEATURE_WINDOWS, Period
from txrisk.sources.literals import create_small_dataframe

DRIFT_BINS = 10


def summarize_periods(
    rows: DataFrame, period_filters: Mapping[str, Column]
) -> DataFrame:
    """Compute the row count, fraud count and time range for each period in `period_filters`."""
    summaries = [
        F.struct(
            F.lit(name).alias("period_name"),
            F.count_if(in_period).alias("n_rows"),
            F.count_if(in_period & metrics.is_fraud()).alias("n_frauds"),
            F.min(F.when(in_period, F.col("ts"))).alias("first_ts"),
            F.max(F.when(in_period, F.col("ts"))).alias("last_ts"),
        )
        for name, in_period in period_filters.items()
    ]
    return rows.agg(F.array(*summaries).alias("periods")).select(F.inline("periods"))


def summarize_by_label(rows: DataFrame) -> DataFrame:
    """Compute summary statistics over each feature's finite values, grouped by fraud label."""
    return (
        _unpivot_features(rows.filter(metrics.is_labelled()), "tx_fraud")
        .groupBy("feature", "tx_fraud")
        .agg(
            F.count("value").alias("n_values"),
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            *_summary_aggregates(),
        )
        .transform(_named)
    )


def compute_moments(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the covariance matrix of `columns` in a single scan, assuming no missing values.

    Returns one row per column with its index (`place`), sample `covariances`, `n_rows`, `mean`
    and whether it is non-constant (`varies`).
    """
    covariances_sql = ", ".join(f"covar_samp(value, {name})" for name in columns)
    return (
        rows.select(
            *columns, F.posexplode(_to_double_array(columns)).alias("place", "value")
        )
        .groupBy("place")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("value").alias("mean"),
            (F.min("value") < F.max("value")).alias("varies"),
            F.expr(f"array({covariances_sql})").alias("covariances"),
        )
    )


def compute_correlations(rows: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of features and label; null for constant columns."""
    columns = [*FEATURES, "tx_fraud"]
    stddev = F.when(F.col("varies"), F.sqrt(F.get("covariances", "place")))
    # The matrix has only 16 rows, so an unpartitioned window is safe.
    stddevs = F.collect_list(F.struct("place", stddev)).over(Window.partitionBy())
    covariances_df = (
        compute_moments(rows, columns)
        .withColumn("deviations", F.map_from_entries(stddevs))
        .select(
            "place",
            "deviations",
            F.posexplode("covariances").alias("other", "covariance"),
        )
    )
    pairs_df = create_small_dataframe(
        rows.sparkSession,
        [
            (i, j, a, b)
            for i, a in enumerate(columns)
            for j, b in enumerate(columns)
            if i < j
        ],
        "place int, other int, column_a string, column_b string",
    )
    return pairs_df.join(covariances_df, ["place", "other"], "left").selectExpr(
        "column_a",
        "column_b",
        "try_divide(covariance, deviations[place] * deviations[other]) AS correlation",
    )


def find_rule_violations(rows: DataFrame) -> DataFrame:
    """Validate stored feature values and return one row per transaction and violated rule."""

    def has_non_monotonic_counts(entity: str, min_count: int) -> Column:
        counts = [min_count, *[f"{entity}_nb_tx_{w}" for w in FEATURE_WINDOWS.days]]
        return F.expr(
            " OR ".join(f"{wider} < {narrower}" for narrower, wider in pairwise(counts))
        )

    violations = {
        "weekend": F.col("is_weekend") != clock.is_weekend("ts"),
        "night": F.col("is_night") != clock.is_night("ts"),
        "customer_counts": has_non_monotonic_counts("customer_id", min_count=1),
        "terminal_counts": has_non_monotonic_counts("terminal_id", min_count=0),
        "risk_range": F.expr(
            " OR ".join(
                f"terminal_id_risk_{w} NOT BETWEEN 0 AND 1"
                for w in FEATURE_WINDOWS.days
            )
        ),
    }
    violated_rules = F.when(is_scorable(), all_true_names(violations)).otherwise(
        F.lit(["missing"])
    )
    return rows.select("transaction_id", F.explode(violated_rules).alias("rule_name"))


def compute_weekly_drift(rows: DataFrame, baseline: Period) -> DataFrame:
    """Compute each feature's population stability index (PSI) for every week after `baseline`.

    Bin edges are the exact deciles of the baseline. A pseudocount of 0.5 is added to every bin
    so the PSI stays finite when a bin is empty.
    """
    edges_df = _compute_decile_edges(rows.filter(baseline.holds()))
    week = F.when(F.col("ts") > baseline.end, clock.week_start("ts")).alias(
        "week_start"
    )
    bin_index_sql = " + ".join(
        f"IF(get(edges, {i}) < value, 1, 0)" for i in range(DRIFT_BINS - 1)
    )
    bin_counts_sql = ", ".join(f"count_if(bin = {i})" for i in range(DRIFT_BINS))
    histograms_df = (
        _unpivot_features(
            rows.filter(F.col("ts") >= baseline.start).select(*FEATURES, week),
            "week_start",
        )
        .dropna(subset="value")
        .join(F.broadcast(edges_df), "feature")
        .selectExpr(
            "feature",
            "week_start",
            "size(edges) + 1 AS n_bins",
            f"{bin_index_sql} AS bin",
        )
        .groupBy("feature", "week_start", "n_bins")
        .agg(
            F.count("*").alias("n_values"),
            F.expr(f"array({bin_counts_sql})").alias("sizes"),
        )
    )

    smoothed_total = F.col("n_values") + 0.5 * F.col("n_bins")
    proportions = F.transform(
        F.slice("sizes", 1, "n_bins"), lambda n: (n + 0.5) / smoothed_total
    )
    baseline_proportions = F.when(F.col("week_start").isNull(), F.col("shares"))
    terms = F.zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return (
        histograms_df.withColumn("shares", proportions)
        .withColumn(
            "expected", F.max(baseline_proportions).over(Window.partitionBy("feature"))
        )
        .dropna(subset="week_start")
        .select("feature", "week_start", "n_values", psi.alias("psi"))
        .transform(_named)
    )


def compute_serving_skew(train_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Compute training-serving skew per feature. Both inputs must contain only scorable rows."""
    feature_indices = [(i,) for i in range(len(FEATURES))]
    train_stats_df = create_small_dataframe(
        train_df.sparkSession, feature_indices, "feature int"
    ).join(
        _unpivot_features(train_df).groupBy("feature").agg(*_summary_aggregates()),
        "feature",
        "left",
    )
    is_out_of_range = ~F.col("value").between(F.col("min_value"), F.col("max_value"))
    serving_stats_df = (
        _unpivot_features(serving_df)
        .join(F.broadcast(train_stats_df), "feature")
        .groupBy("feature")
        .agg(
            F.avg("value").alias("live_mean"),
            percent(F.count_if(is_out_of_range), F.count(is_out_of_range)).alias(
                "outside_pct"
            ),
        )
    )
    skew_df = train_stats_df.join(serving_stats_df, "feature", "left").selectExpr(
        "feature",
        "mean_value AS train_mean",
        "live_mean",
        "try_divide(live_mean - mean_value, stddev_value) AS mean_shift",
        "outside_pct",
    )
    return _named(skew_df)


def _compute_decile_edges(rows: DataFrame) -> DataFrame:
    """Return at most one row per feature, with its distinct deciles in ascending order."""
    counts_df = (
        _unpivot_features(rows)
        .dropna(subset="value")
        .groupBy("feature", "value")
        .count()
    )
    cumulative_df = with_running_totals(counts_df, ["feature"], ["value"], ["count"])

    def get_decile_index(rank_sql: str) -> Column:
        return F.expr(
            f"least(({rank_sql}) * {DRIFT_BINS} DIV total_count, {DRIFT_BINS - 1})"
        )

    is_decile_edge = get_decile_index("running_count") > get_decile_index(
        "running_count - count"
    )
    edges = F.sort_array(F.collect_list("value")).alias("edges")
    return cumulative_df.filter(is_decile_edge).groupBy("feature").agg(edges)


def _to_double_array(columns: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'double({name})' for name in columns)})")


def _unpivot_features(rows: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot features to (`feature` index, `value`) rows, setting non-finite values to null."""
    long_df = rows.select(
        *id_cols, F.posexplode(_to_double_array(FEATURES)).alias("feature", "value")
    )
    return long_df.withColumn("value", finite_or_null(F.col("value")))


def _named(rows: DataFrame) -> DataFrame:
    named_df = rows.withColumn("feature", F.get(F.lit(list(FEATURES)), "feature"))
    return named_df.withColumnRenamed("feature", "feature_name")


def _summary_aggregates() -> list[Column]:
    # Merging partial aggregates can give a constant column a stddev of 1e-17 instead of zero.
    has_variance = (F.min("value") < F.max("value")).cast("double")
    return [
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        (F.stddev_samp("value") * has_variance).alias("stddev_value"),
    ]
