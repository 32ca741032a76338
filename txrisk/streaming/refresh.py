"""Streaming scoring with periodic model retraining."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions import clock, metrics
from txrisk.operators.training import TrainingSet, fit_logistic
from txrisk.schemas import EVENT_FIELDS
from txrisk.sources.batch_log import BatchLog
from txrisk.sources.registry import Registry
from txrisk.sources.topics import Source
from txrisk.sources.workspace import materialize
from txrisk.streaming.runtime import Run
from txrisk.streaming.scoring import read_decoded_stream, score_with_version

log = logging.getLogger(__name__)


def score_and_refit(
    spark: SparkSession,
    source: Source,
    registry: str,
    target: str,
    run: Run,
    memory_days: int = 30,
    min_per_class: int = 20,
    refit_every: int = 1,
) -> StreamingQuery:
    """Score each batch with the latest model, periodically refitting and publishing a new version.

    Each message is scored before it is used for training, so its label does not leak into its
    score. Every `refit_every` batches, the model is refitted on the latest record of each
    transaction that arrived in the last `memory_days`, provided both classes have at least
    `min_per_class` rows. Versions published by other jobs in the meantime are also picked up.
    """
    model_registry = Registry(spark, registry)
    stream_df = (
        read_decoded_stream(spark, source, run)
        .filter("valid")
        .select(*source.order, *EVENT_FIELDS)
    )

    def score_with_latest_model(df: DataFrame) -> DataFrame:
        version = model_registry.latest_version()
        return score_with_version(
            df, version, model_registry.load(version), "ts", "tx_fraud"
        )

    score_log = BatchLog.create(
        spark, target, score_with_latest_model(stream_df).schema
    )
    event_log = BatchLog.create(spark, f"{target}/_events", stream_df.schema)

    def refit_model(batch_df: DataFrame, origin: str) -> None:
        cutoff_expr = F.unix_micros(
            clock.add_seconds(F.max("arrived_at"), -memory_days * clock.DAY)
        )
        (cutoff_micros,) = (
            batch_df.filter(metrics.is_labelled()).agg(cutoff_expr).first()
        )
        if cutoff_micros is None or model_registry.version_from(origin) is not None:
            return
        recent_df = event_log.read().filter(
            F.col("arrived_at") >= F.timestamp_micros(F.lit(cutoff_micros))
        )
        latest_df = recent_df.groupBy("transaction_id").agg(
            F.max(F.struct("*")).alias("event")
        )
        training_set = TrainingSet.of(materialize(latest_df.select("event.*")))
        if min(training_set.frauds, training_set.genuine) >= max(min_per_class, 1):
            version = model_registry.publish(fit_logistic(training_set).model, origin)
            log.info(
                "published version %d, fitted on %d transactions",
                version,
                training_set.size,
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = event_log.write(batch_df, batch_id)
        score_log.write(score_with_latest_model(new_events_df), batch_id)
        if (batch_id + 1) % refit_every == 0:
            # The origin is stored with the version, making publishing idempotent on batch replay.
            refit_model(new_events_df, origin=f"{run.checkpoint} batch {batch_id}")

    return run.start(stream_df, process_batch)
