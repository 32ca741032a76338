"""Running metrics over an event topic. Redelivered messages are not deduplicated."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions import clock, metrics
from txrisk.functions.numbers import percent, sum_if
from txrisk.operators.scoring import with_margins
from txrisk.sources.registry import Registry
from txrisk.sources.topics import Source
from txrisk.streaming.runtime import Run
from txrisk.streaming.scoring import read_decoded_stream, read_scored_stream


def count_frauds(
    spark: SparkSession,
    source: Source,
    registry: str,
    target: str,
    run: Run,
    version: int | None = None,
) -> StreamingQuery:
    """Maintain a single-row table counting received, scored and predicted-fraud messages."""
    model = Registry(spark, registry).load(version)
    is_flagged = F.col("margin") > 0
    totals_df = model.with_margin(
        read_decoded_stream(spark, source, run), "margin"
    ).agg(
        F.lit("fraud").alias("counter"),
        F.count("*").alias("n_messages"),
        F.count_if("valid").alias("n_scored"),
        F.count_if(F.col("valid") & is_flagged).alias("n_predicted_fraud"),
    )
    return run.into_table(totals_df, target, key=["counter"])


def track_hourly_alerts(
    spark: SparkSession,
    source: Source,
    registry: str,
    target: str,
    run: Run,
    version: int | None = None,
) -> StreamingQuery:
    """Maintain a table of the alert rate and total flagged amount per event-time hour.

    There is no watermark: each hour needs only one state row, and late messages always update it.
    """
    is_alert = F.col("prediction") == 1
    hourly_df = (
        read_scored_stream(spark, source, registry, run, version)
        .groupBy(clock.truncate_to_interval("ts", clock.HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_scored"),
            F.count_if(is_alert).alias("n_alerts"),
            percent(F.count_if(is_alert), F.count("*")).alias("alert_pct"),
            sum_if(is_alert, "tx_amount").alias("alert_amount"),
        )
    )
    return run.into_table(hourly_df, target, key=["hour_start"])


def compare_in_shadow(
    spark: SparkSession,
    source: Source,
    registry: str,
    target: str,
    run: Run,
    serving: int,
    shadow: int,
) -> StreamingQuery:
    """Maintain a table of serving and shadow model metrics on the same labelled messages."""
    models = Registry(spark, registry).load_versions(serving, shadow)
    labelled_df = read_decoded_stream(spark, source, run).filter(
        F.col("valid") & metrics.is_labelled()
    )
    scored_df = with_margins(
        labelled_df, **{f"by_{v}": model for v, model in models.items()}
    )
    predictions_df = scored_df.selectExpr(
        "tx_fraud", *[f"by_{v} > 0 AS by_{v}" for v in models]
    )
    models_disagree = F.col(f"by_{serving}") != F.col(f"by_{shadow}")
    # Use a global aggregation so that both versions have a row from the first batch onward.
    version_counts = [
        F.struct(
            F.lit(version).cast("bigint").alias("model_version"),
            *metrics.decision_counts(F.col(f"by_{version}")),
            F.count_if(F.col(f"by_{version}") & models_disagree).alias(
                "n_flagged_alone"
            ),
        )
        for version in models
    ]
    comparison_df = (
        predictions_df.agg(F.array(*version_counts).alias("versions"))
        .select(F.inline("versions"))
        .select(
            "model_version",
            F.col("n_rows").alias("n_scored"),
            "true_positives",
            "false_positives",
            "n_flagged_alone",
            metrics.recall_pct(),
            metrics.roc(),
        )
    )
    return run.into_table(comparison_df, target, key=["model_version"])
