from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs import serving
from txrisk.operators import delivery, events, outcomes, requests
from txrisk.schemas import EVENT_FIELDS
from txrisk.settings import STAGING_VERSION
from txrisk.sources.dataset import Dataset
from txrisk.sources.topics import FolderTopic
from txrisk.sources.workspace import new_scratch_path


def batch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full feature table with the serving model and return the stored predictions."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "scores")
    return serving.score_table(
        spark,
        dataset.path("feature_rows"),
        dataset.registry.path,
        target=f"{output_dir}/predictions",
        quarantine=f"{output_dir}/unscored",
        version=STAGING_VERSION,
    )


def files_to_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw files, build features and return the resulting predictions."""
    dataset = Dataset(spark, data_dir)
    return serving.files_to_scores(
        spark,
        dataset.restore_files(),
        dataset.registry.path,
        new_scratch_path(spark, "chain"),
        STAGING_VERSION,
    )


def score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all prediction requests and return the stored responses."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "requests")
    return serving.score_requests(
        spark,
        dataset.path("predict_requests"),
        dataset.registry.path,
        target=f"{output_dir}/answers",
        quarantine=f"{output_dir}/rejected",
        version=STAGING_VERSION,
    ).rows


def known_fraud_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit each known fraud as a request to the serving model and return the responses."""
    dataset = Dataset(spark, data_dir)
    requests_path = new_scratch_path(spark, "fraud-requests")
    return serving.check_known_frauds(
        spark,
        dataset.path("feature_rows"),
        dataset.registry.path,
        requests_path,
        STAGING_VERSION,
    ).rows


def request_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation errors for each rejected prediction request."""
    return requests.get_field_errors(Dataset(spark, data_dir).read("predict_requests"))


def fraud_counter_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction service's fraud counter at each 30-second monitoring scrape."""
    dataset = Dataset(spark, data_dir)
    responses_df = requests.answer(
        dataset.read("predict_requests"), dataset.registry.load(STAGING_VERSION)
    )
    return requests.compute_counter_scrapes(responses_df)


def encode_feature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full feature table to a topic as keyed JSON messages and return them."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    serving.publish_features(
        spark, Dataset(spark, data_dir).path("feature_rows"), topic
    )
    return topic.read(spark)


def replay_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ten random feature rows for the stream scorer and return the messages."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    serving.replay_sample(
        spark, Dataset(spark, data_dir).path("feature_rows"), topic, seed=0
    )
    return topic.read(spark)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived topic into a typed table, keeping every parseable field."""
    decoded_df = events.decode_messages(
        Dataset(spark, data_dir).read("scoring_messages")
    )
    return decoded_df.select("message_id", *EVENT_FIELDS)


def message_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, redelivered, incorrectly keyed and late messages per shard."""
    return delivery.audit_messages(Dataset(spark, data_dir).read("scoring_messages"))


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the topic so their messages can be resent."""
    return delivery.find_offset_gaps(Dataset(spark, data_dir).read("scoring_messages"))


def scoring_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages with zero or multiple outcomes, and outcomes with no matching message."""
    tables = ("scoring_messages", "scoring_results", "scoring_quarantine")
    return outcomes.reconcile(*map(Dataset(spark, data_dir).read, tables))


def scoring_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly scoring latency and backlog size."""
    dataset = Dataset(spark, data_dir)
    return outcomes.compute_lag_profile(
        dataset.read("scoring_messages"), dataset.read("scoring_results")
    )


def repair_result_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scores missed by a faulty run to a copy of its result topic and return them."""
    dataset = Dataset(spark, data_dir)
    result_topic = FolderTopic(new_scratch_path(spark, "results"))
    result_topic.append(
        dataset.read("scoring_results").selectExpr(
            "msg_key AS key", "msg_value AS value"
        )
    )
    return serving.repair_results(
        spark, dataset.topic, result_topic, dataset.registry.path, STAGING_VERSION
    )
