"""Streaming jobs that score an event topic. Invalid messages never fail the query.

For jobs that take a model `version`, the default is the serving version at startup.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.model import Model, MLlibModel
from txrisk.operators import events
from txrisk.operators.scoring import with_score
from txrisk.schemas import EVENT_FIELDS
from txrisk.sources.batch_log import BatchLog
from txrisk.sources.registry import Registry
from txrisk.sources.topics import BatchWriter, Sink, Source
from txrisk.streaming.runtime import Run, cached, first_seen

SCORE_COLUMNS = (
    "message_id",
    "transaction_id",
    "model_version",
    "fraud_probability",
    "prediction",
)


def score_topic(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    registry: str,
    quarantine: str,
    run: Run,
    version: int | None = None,
) -> StreamingQuery:
    """Publish a keyed result for each valid message and quarantine invalid messages."""
    model = Registry(spark, registry).load(version)
    return _publish_results(
        read_decoded_stream(spark, source, run), model, sink, quarantine, run
    )


def score_topic_with_saved_model(
    spark: SparkSession,
    source: Source,
    sink: Sink,
    model_path: str,
    quarantine: str,
    run: Run,
) -> StreamingQuery:
    """Publish results like `score_topic`, using any saved MLlib classifier."""
    model = MLlibModel(PipelineModel.load(model_path))
    return _publish_results(
        read_decoded_stream(spark, source, run), model, sink, quarantine, run
    )


def sort_out_messages(
    spark: SparkSession, source: Source, target: str, quarantine: str, run: Run
) -> StreamingQuery:
    """Route valid messages to a typed event table and quarantine the rest with a reason."""
    messages_df = read_decoded_stream(spark, source, run)
    typed_df = messages_df.select("message_id", "arrived_at", *EVENT_FIELDS)
    event_log = BatchLog.create(spark, target, typed_df.schema)
    return _start_with_quarantine(messages_df, event_log.write, quarantine, run)


def append_scores(
    spark: SparkSession,
    source: Source,
    registry: str,
    target: str,
    run: Run,
    version: int | None = None,
) -> StreamingQuery:
    """Append each valid message's score and model version to a table.

    To roll out a new version, restart the stream with the same checkpoint and table.
    """
    model_registry = Registry(spark, registry)
    version = model_registry.serving_version() if version is None else version
    valid_df = read_decoded_stream(spark, source, run).filter("valid")
    return run.into_table(
        score_with_version(valid_df, version, model_registry.load(version)), target
    )


def upsert_scores(
    spark: SparkSession,
    source: Source,
    registry: str,
    target: str,
    run: Run,
    version: int | None = None,
) -> StreamingQuery:
    """Upsert the score of each transaction's latest valid message into a table."""
    latest_score = F.max(F.struct(*source.order, "fraud_probability", "prediction"))
    latest_scores_df = (
        read_scored_stream(spark, source, registry, run, version)
        .groupBy("transaction_id")
        .agg(latest_score.alias("last"), F.count("*").alias("n_deliveries"))
        .select("transaction_id", "last.*", "n_deliveries")
        .select(
            "transaction_id",
            "message_id",
            "fraud_probability",
            "prediction",
            "n_deliveries",
        )
    )
    return run.into_table(
        latest_scores_df, target, key=["transaction_id"], large_state=True
    )


def raise_alerts(
    spark: SparkSession,
    source: Source,
    registry: str,
    target: str,
    run: Run,
    version: int | None = None,
) -> StreamingQuery:
    """Append one alert per transaction predicted as fraud, deduplicating redeliveries."""
    flagged_df = (
        read_scored_stream(spark, source, registry, run, version)
        .filter("prediction = 1")
        .select("transaction_id", "message_id", "ts", "tx_amount")
    )
    return run.into_table(
        first_seen(flagged_df, ["transaction_id"]), target, large_state=True
    )


def read_decoded_stream(spark: SparkSession, source: Source, run: Run) -> DataFrame:
    return events.decode_messages(source.watch(spark, **run.limits))


def read_scored_stream(
    spark: SparkSession, source: Source, registry: str, run: Run, version: int | None
) -> DataFrame:
    model = Registry(spark, registry).load(version)
    return with_score(read_decoded_stream(spark, source, run).filter("valid"), model)


def score_with_version(
    valid_df: DataFrame, version: int, model: Model, *extra_cols: str
) -> DataFrame:
    versioned_df = valid_df.withColumn("model_version", F.lit(version).cast("bigint"))
    return with_score(versioned_df, model).select(*SCORE_COLUMNS, *extra_cols)


def _publish_results(
    messages_df: DataFrame, model: Model, sink: Sink, quarantine: str, run: Run
) -> StreamingQuery:
    publish = sink.batch_writer(messages_df.sparkSession)

    def score_and_publish(valid_df: DataFrame, batch_id: int) -> None:
        publish(events.to_result_messages(with_score(valid_df, model)), batch_id)

    return _start_with_quarantine(messages_df, score_and_publish, quarantine, run)


def _start_with_quarantine(
    messages_df: DataFrame, write_valid: BatchWriter, quarantine: str, run: Run
) -> StreamingQuery:
    schema = events.get_invalid_messages(messages_df).schema
    quarantine_log = BatchLog.create(messages_df.sparkSession, quarantine, schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_valid(batch_df.filter("valid"), batch_id)
            quarantine_log.write(events.get_invalid_messages(batch_df), batch_id)

    # Valid messages are already parsed, so null out their raw payload to shrink the cached batch.
    invalid_payload = F.when(~F.col("valid"), F.col("msg_value"))
    return run.start(messages_df.withColumn("msg_value", invalid_payload), write_batch)
