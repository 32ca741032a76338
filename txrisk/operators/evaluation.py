"""Evaluation metrics for model versions. All versions are evaluated in a single scan."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import clock, metrics
from txrisk.functions.numbers import is_finite, percent, sum_if
from txrisk.model import LinearModel, Model, MLlibModel
from txrisk.operators.scoring import (
    ModelVersions,
    compute_margins_by_version,
    filter_scorable,
    filter_labeled_scorable,
    with_margins,
    with_score,
)
from txrisk.sources.literals import create_small_dataframe

PARITY_SCHEMA = (
    "tx_date date, n_rows bigint, n_flagged bigint, n_other_decisions bigint,"
    " max_probability_gap double"
)


def fill_missing_versions(counts_df: DataFrame, versions: ModelVersions) -> DataFrame:
    """Add a row of nulls for each model version missing from `counts_df`."""
    versions_df = create_small_dataframe(
        counts_df.sparkSession, zip(versions), "model_version bigint"
    )
    return versions_df.join(counts_df, "model_version", "left")


def evaluate_versions(df: DataFrame, versions: ModelVersions) -> DataFrame:
    """Compute decision counts, `recall_pct` and `roc` per version on labeled, scorable rows."""
    scored_df = compute_margins_by_version(
        filter_labeled_scorable(df), versions, "tx_fraud"
    )
    counts_df = scored_df.groupBy("model_version").agg(
        *metrics.decision_counts(F.col("margin") > 0)
    )
    filled_df = fill_missing_versions(counts_df, versions).fillna(0)
    return filled_df.select("*", metrics.recall_pct(), metrics.roc())


def evaluate_by_group(df: DataFrame, model: Model, group_col: str) -> DataFrame:
    """Compute decision counts, recall, ROC AUC and log loss per group of labeled, scorable rows."""
    margin = F.col("margin")
    mean_loss = F.avg(metrics.log_loss(margin)).alias("log_loss")
    return (
        model.with_margin(filter_labeled_scorable(df), "margin")
        .groupBy(group_col)
        .agg(*metrics.decision_counts(margin > 0), mean_loss)
        .select(
            group_col,
            *metrics.DECISION_COUNTS,
            metrics.recall_pct(),
            metrics.roc(),
            "log_loss",
        )
    )


def compute_confusion_matrix(df: DataFrame, versions: ModelVersions) -> DataFrame:
    """Compute the confusion matrix, recall, precision and ROC AUC for each version."""
    return evaluate_versions(df, versions).select(
        "model_version",
        "true_positives",
        "false_positives",
        F.expr("n_frauds - true_positives AS false_negatives"),
        F.expr("n_rows - n_frauds - false_positives AS true_negatives"),
        "recall_pct",
        metrics.precision_pct(),
        "roc",
    )


def compute_daily_metrics(df: DataFrame, versions: ModelVersions) -> DataFrame:
    """Compute daily recall, daily ROC AUC and 7-day rolling recall for each version."""
    scored_df = compute_margins_by_version(
        filter_labeled_scorable(df),
        versions,
        clock.utc_date("ts").alias("tx_date"),
        "tx_fraud",
    )
    daily_df = scored_df.groupBy("model_version", "tx_date").agg(
        *metrics.decision_counts(F.col("margin") > 0)
    )
    window_7d = (
        Window.partitionBy("model_version")
        .orderBy(F.unix_date("tx_date"))
        .rangeBetween(-6, 0)
    )
    recall_7d = percent(
        F.sum("true_positives").over(window_7d), F.sum("n_frauds").over(window_7d)
    )
    return daily_df.select(
        "model_version",
        "tx_date",
        "n_rows",
        "n_frauds",
        F.expr("true_positives + false_positives AS n_flagged"),
        metrics.recall_pct(),
        metrics.roc(),
        recall_7d.alias("recall_7d_pct"),
    )


def recall_by_scenario(df: DataFrame, versions: ModelVersions) -> DataFrame:
    """Compute recall and the detected and missed amounts per version and fraud scenario."""
    fraud_df = filter_scorable(df).filter(metrics.is_fraud())
    is_flagged = F.col("margin") > 0
    return (
        compute_margins_by_version(fraud_df, versions, "tx_fraud_scenario", "tx_amount")
        .groupBy("model_version", "tx_fraud_scenario")
        .agg(
            F.count("*").alias("n_frauds"),
            F.count_if(is_flagged).alias("n_caught"),
            percent(F.count_if(is_flagged), F.count("*")).alias("recall_pct"),
            sum_if(is_flagged, "tx_amount").alias("amount_caught"),
            sum_if(~is_flagged, "tx_amount").alias("amount_missed"),
        )
    )


def compute_calibration(
    df: DataFrame, versions: ModelVersions, n_bins: int = 10
) -> DataFrame:
    """Compare predicted probability with observed fraud rate per version and equal-width bin."""
    probability = F.col("probability")
    probability_bin = F.least(F.floor(probability * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )
    return (
        _predict_probabilities(df, versions)
        .groupBy("model_version", probability_bin.alias("probability_bin"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(probability).alias("mean_probability"),
            F.avg("tx_fraud").alias("fraud_rate"),
            F.avg((probability - F.col("tx_fraud")) ** 2).alias("brier_score"),
        )
    )


def threshold_sweep(df: DataFrame, versions: ModelVersions) -> DataFrame:
    """Evaluate each version at probability thresholds from 1 to 99 percent.

    Each row is counted once, in the bucket of the highest threshold it exceeds. The curve is the
    cumulative sum over at most 101 buckets.
    """
    rounded_pct = F.rint(F.col("probability") * 100)
    bucket = F.when(F.col("probability") > rounded_pct / 100, rounded_pct).otherwise(
        rounded_pct - 1
    )
    bucket_counts_df = (
        _predict_probabilities(df, versions)
        .groupBy("model_version", bucket.cast("int").alias("threshold_pct"))
        .agg(*metrics.class_counts())
    )
    grid_df = create_small_dataframe(
        df.sparkSession,
        [(version, pct) for version in versions for pct in range(-1, 100)],
        "model_version bigint, threshold_pct int",
    )
    version_window = Window.partitionBy("model_version")
    cumulative_window = version_window.orderBy(F.desc("threshold_pct"))
    tp = F.sum("frauds").over(cumulative_window)
    fp = F.sum("genuine").over(cumulative_window)
    return (
        grid_df.join(bucket_counts_df, grid_df.columns, "left")
        .fillna(0)
        .select(
            *grid_df.columns,
            tp.alias("true_positives"),
            fp.alias("false_positives"),
            percent(tp, F.sum("frauds").over(version_window)).alias("recall_pct"),
            percent(fp, F.sum("genuine").over(version_window)).alias("false_alarm_pct"),
        )
        .select("*", metrics.precision_pct())
        .filter("threshold_pct > 0")
    )


def find_disagreements(df: DataFrame, staging: Model, latest: Model) -> DataFrame:
    """Return the scorable rows flagged by exactly one model, indicating which model is correct."""
    staging_flagged = F.col("staging") > 0
    latest_flagged = F.col("latest") > 0
    flagged_by = F.when(staging_flagged, "staging").otherwise("latest")
    other_role = F.when(staging_flagged, "latest").otherwise("staging")
    correct_role = F.when(F.col("tx_fraud") == 1, flagged_by).when(
        F.col("tx_fraud") == 0, other_role
    )
    return (
        with_margins(filter_scorable(df), staging=staging, latest=latest)
        .filter(staging_flagged != latest_flagged)
        .select(
            "transaction_id",
            "tx_fraud",
            metrics.probability(F.col("staging")).alias("probability_staging"),
            metrics.probability(F.col("latest")).alias("probability_latest"),
            flagged_by.alias("flagged_by"),
            correct_role.alias("correct_role"),
        )
    )


def parity(
    df: DataFrame, pipeline_model: PipelineModel, linear_model: LinearModel
) -> DataFrame:
    """Compare the scores of an MLlib pipeline and its registered linear model for each date."""
    abs_diff = F.abs(F.col("fraud_probability") - metrics.probability(F.col("margin")))
    pipeline_flagged = F.col("prediction") == 1
    linear_flagged = F.col("margin") > 0
    return (
        with_score(filter_scorable(df), MLlibModel(pipeline_model))
        .withColumn("margin", linear_model.margin())
        .groupBy(clock.utc_date("ts").alias("tx_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(pipeline_flagged).alias("n_flagged"),
            F.count_if(pipeline_flagged != linear_flagged).alias("n_other_decisions"),
            F.max(abs_diff).alias("max_probability_gap"),
        )
    )


def bootstrap_metric_deltas(
    df: DataFrame,
    staging: Model,
    latest: Model,
    n_resamples: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Compute recall and ROC AUC deltas (`latest` - `staging`) with 95% bootstrap intervals.

    Both deltas depend only on six counts: for each class, the rows that only `staging` flags,
    that both models agree on, and that only `latest` flags. Resampling rows is therefore
    equivalent to a multinomial draw over those counts, so any number of resamples needs one scan.
    """
    scored_df = with_margins(
        filter_labeled_scorable(df), staging=staging, latest=latest
    )
    prediction_delta = F.expr("int(latest > 0) - int(staging > 0)")
    counts = np.zeros((2, 3), dtype=np.int64)
    for label, delta, count in (
        scored_df.groupBy("tx_fraud", prediction_delta).count().collect()
    ):
        counts[label, delta + 1] = count

    if counts.sum(axis=1).all():
        total = counts.sum()
        draws = np.random.default_rng(seed).multinomial(
            total, counts.ravel() / total, n_resamples
        )
        draws = draws.reshape(-1, 2, 3)
        observed = _compute_metric_deltas(counts)
        resampled = _compute_metric_deltas(draws[draws.sum(axis=2).all(axis=1)])
        result = [
            (
                name,
                float(observed[name]),
                *np.percentile(resampled[name], [2.5, 97.5]).tolist(),
            )
            for name in observed
        ]
    else:
        result = [(name, None, None, None) for name in ("recall", "roc")]
    schema = "metric_name string, observed_gap double, gap_low double, gap_high double"
    return create_small_dataframe(df.sparkSession, result, schema)


def metric_history(entries_df: DataFrame) -> DataFrame:
    """Return the latest finite value per run and metric, with its change from the previous run."""
    latest_entry = F.max(F.struct("logged_at", "entry_id", "metric_value")).alias(
        "last"
    )
    runs_df = (
        entries_df.filter(is_finite("metric_value"))
        .groupBy("experiment", "run_id", "metric_name")
        .agg(latest_entry)
    )
    metric_window = Window.partitionBy("experiment", "metric_name").orderBy("last")
    value = F.col("last.metric_value")
    return runs_df.select(
        "experiment",
        "run_id",
        "metric_name",
        value,
        "last.logged_at",
        (value - F.lag(value).over(metric_window)).alias("value_change"),
    )


def _predict_probabilities(df: DataFrame, versions: ModelVersions) -> DataFrame:
    scored_df = compute_margins_by_version(
        filter_labeled_scorable(df), versions, "tx_fraud"
    )
    return scored_df.withColumn("probability", metrics.probability(F.col("margin")))


def _compute_metric_deltas(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Compute recall and ROC AUC deltas from counts indexed [..., label, prediction delta + 1]."""
    rate_deltas = (counts[..., 2] - counts[..., 0]) / counts.sum(axis=-1)
    fpr_delta = rate_deltas[..., 0]
    tpr_delta = rate_deltas[..., 1]
    return {"recall": tpr_delta, "roc": (tpr_delta - fpr_delta) / 2}
