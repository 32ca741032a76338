"""Jobs for batch scoring and for publishing transactions as messages to the stream scorer.

An optional model `version` always defaults to the serving version.
"""

import logging
import random
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import clock
from txrisk.functions.numbers import percent
from txrisk.jobs.feature_store import build_features
from txrisk.jobs.ingest import clean_files
from txrisk.jobs.paths import overwrites
from txrisk.model import Model, MLlibModel
from txrisk.operators import events, scoring
from txrisk.operators.requests import answer
from txrisk.schemas import EVENT_FIELDS, REQUEST_SCHEMA
from txrisk.sources import filesystem, raw_files
from txrisk.sources.registry import Registry
from txrisk.sources.tables import read_table, write_table
from txrisk.sources.topics import Sink, Source, Topic
from txrisk.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

_PREDICTION_COLUMNS = (
    "transaction_id",
    "ts",
    "tx_fraud",
    "fraud_probability",
    "prediction",
)
_RESPONSE_COLUMNS = ("request_id", "accepted", "transaction_id", "prediction")


class ResponseSummary(NamedTuple):
    rows: DataFrame
    n_predicted_fraud: int


class FraudCheck(NamedTuple):
    rows: DataFrame
    caught_pct: float | None


@overwrites("target", "quarantine")
def score_table(
    spark: SparkSession,
    features: str,
    registry: str,
    target: str,
    quarantine: str,
    version: int | None = None,
) -> DataFrame:
    """Score a feature table, quarantining rows with a missing or infinite feature."""
    model = Registry(spark, registry).load(version)
    return _write_scores(read_table(spark, features), model, target, quarantine)


@overwrites("target", "quarantine")
def score_with_saved_model(
    spark: SparkSession, features: str, model_path: str, target: str, quarantine: str
) -> DataFrame:
    """Score a feature table with any saved MLlib classifier, such as a random forest."""
    model = MLlibModel(PipelineModel.load(model_path))
    return _write_scores(read_table(spark, features), model, target, quarantine)


def files_to_scores(
    spark: SparkSession,
    files: str,
    registry: str,
    run_folder: str,
    version: int | None = None,
) -> DataFrame:
    """Clean raw files, build features and score them, skipping steps that already completed.

    Tables are written under `run_folder`. Each completed table gets a marker file with the
    fingerprint of the raw files, so partial or stale tables are never reused.
    """
    version = (
        Registry(spark, registry).serving_version() if version is None else version
    )
    clean_path = f"{run_folder}/clean"
    features_path = f"{run_folder}/features"
    scores_path = f"{run_folder}/predictions_v{version}"
    quarantine_path = f"{run_folder}/unscored"
    steps = {
        clean_path: lambda: clean_files(spark, files, clean_path),
        features_path: lambda: build_features(
            spark, clean_path, features_path, is_clean=True
        ),
        scores_path: lambda: score_table(
            spark, features_path, registry, scores_path, quarantine_path, version
        ),
    }
    fingerprint = raw_files.fingerprint(spark, files)
    for table_path, run_step in steps.items():
        marker_path = f"{table_path}/_made_from"
        if (
            filesystem.exists(spark, marker_path)
            and filesystem.read_text(spark, marker_path) == fingerprint
        ):
            log.info("reusing %s", table_path)
        else:
            run_step()
            filesystem.create_text_atomically(spark, marker_path, fingerprint)
    return read_table(spark, scores_path)


@overwrites("target", "quarantine")
def score_requests(
    spark: SparkSession,
    requests: str,
    registry: str,
    target: str,
    quarantine: str,
    version: int | None = None,
) -> ResponseSummary:
    """Score a table of prediction requests, quarantining rejected requests with a reason."""
    model = Registry(spark, registry).load(version)
    is_rejected = ~F.col("accepted")
    responses_df = answer(read_table(spark, requests), model)
    rejected_body = F.when(is_rejected, F.col("request_body"))
    with scratch_scope(spark):
        # Materialize first to avoid parsing every request body once per output table.
        responses_df = materialize(
            responses_df.withColumn("request_body", rejected_body)
        )
        write_table(
            responses_df.filter(is_rejected).select(*REQUEST_SCHEMA.names, "reason"),
            quarantine,
        )
        written_df = write_table(responses_df.select(*_RESPONSE_COLUMNS), target)
    n_predicted_fraud = written_df.filter("prediction = 1").count()
    log.info("requests predicted fraud: %d", n_predicted_fraud)
    return ResponseSummary(written_df, n_predicted_fraud)


@overwrites("bodies")
def check_known_frauds(
    spark: SparkSession,
    features: str,
    registry: str,
    bodies: str,
    version: int | None = None,
) -> FraudCheck:
    """Write and score a request for each known fraud, and compute recall on accepted requests."""
    model = Registry(spark, registry).load(version)
    requests_df = (
        read_table(spark, features)
        .filter("tx_fraud = 1")
        .select(
            F.col("transaction_id").alias("request_id"),
            clock.format_utc("ts").alias("ts_text"),
            events.request_body().alias("request_body"),
        )
    )
    responses_df = answer(write_table(requests_df, bodies), model)
    results_df = materialize(
        responses_df.selectExpr(
            "request_id AS transaction_id", "ts_text", "accepted", "prediction"
        )
    )
    (recall_pct,) = results_df.agg(
        percent(F.sum("prediction"), F.count("prediction"))
    ).first()
    log.info("percent of accepted frauds caught: %s", recall_pct)
    return FraudCheck(results_df, recall_pct)


def publish_features(spark: SparkSession, features: str, sink: Sink) -> None:
    """Publish every row of a feature table as a keyed message."""
    sink.append(events.to_messages(read_table(spark, features)))


def replay_sample(
    spark: SparkSession,
    features: str,
    sink: Sink,
    size: int = 10,
    seed: int | None = None,
) -> None:
    """Publish a small random sample of a feature table as keyed messages.

    Selects the rows with the lowest seeded hashes. This needs one scan and no count, gives an
    exact sample size, and is deterministic across task retries. Without a seed, each call draws
    a new sample.
    """
    seed = random.getrandbits(31) if seed is None else seed
    events_df = read_table(spark, features).select(*EVENT_FIELDS)
    sample_df = events_df.orderBy(F.xxhash64(F.lit(seed), "transaction_id")).limit(size)
    sink.append(events.to_messages(sample_df))


def repair_results(
    spark: SparkSession,
    source: Source,
    results: Topic,
    registry: str,
    version: int | None = None,
) -> DataFrame:
    """Publish and return results for transactions that have a valid message but no result.

    Each transaction is scored from its latest valid message. Missing results are determined from
    the result topic itself, so reruns publish no duplicates, even after an interruption.
    """
    model = Registry(spark, registry).load(version)
    published_df = events.with_transaction_id(results.delivered(spark))
    valid_df = events.decode_messages(source.delivered(spark)).filter("valid")
    latest_result = F.max(F.struct(*source.order, *_PREDICTION_COLUMNS[1:])).alias(
        "last"
    )
    missing_df = materialize(
        scoring.with_score(valid_df, model)
        .groupBy("transaction_id")
        .agg(latest_result)
        # An anti join would be pushed below the aggregate, where a transaction has many rows.
        .join(published_df.groupBy("transaction_id").count(), "transaction_id", "left")
        .filter("count IS NULL")
        .select(
            "transaction_id",
            "last.message_id",
            *[f"last.{c}" for c in _PREDICTION_COLUMNS[1:]],
        )
    )
    if n_missing := missing_df.count():
        results.amend(events.to_result_messages(missing_df))
    log.info("results published: %d", n_missing)
    return missing_df


def _write_scores(
    rows: DataFrame, model: Model, target: str, quarantine: str
) -> DataFrame:
    write_table(scoring.filter_unscorable(rows), quarantine)
    scored_df = scoring.with_score(scoring.filter_scorable(rows), model)
    return write_table(scored_df.select(*_PREDICTION_COLUMNS), target)
