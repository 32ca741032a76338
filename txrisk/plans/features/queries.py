from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import clock
from txrisk.jobs import feature_store
from txrisk.operators import features, lookup, ranking
from txrisk.plans.ingest.queries import clean_transactions
from txrisk.schemas import EVENT_FIELDS
from txrisk.settings import TEST_PERIOD
from txrisk.sources.dataset import Dataset
from txrisk.sources.workspace import materialize, new_scratch_path

BACKFILL_DATES = (date(2022, 11, 26), date(2022, 12, 3))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's whole-second timestamp, calendar fields, flags and hour bucket."""
    transactions_df = features.with_ts(
        Dataset(spark, data_dir).read("card_transactions")
    )
    return features.with_calendar(transactions_df).select(
        "transaction_id",
        "ts",
        F.col("tx_datetime").alias("ts_text"),
        "year",
        "month",
        "day",
        "is_weekend",
        "is_night",
        clock.epoch_hour("ts").alias("hour_bucket"),
    )


def customer_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling customer transaction counts and mean amounts for each clean transaction."""
    transactions_df = _materialize_clean_transactions(
        spark, data_dir, "customer_id", "tx_amount"
    )
    return features.with_customer_features(transactions_df).drop("tx_amount")


def terminal_delay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the terminal counts whose differences give each clean transaction's risk features."""
    return features.terminal_delay_counts(
        _materialize_clean_transactions(spark, data_dir, "terminal_id", "tx_fraud")
    )


def terminal_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute terminal volume and fraud rate per clean transaction, lagged by the label delay."""
    transactions_df = _materialize_clean_transactions(
        spark, data_dir, "terminal_id", "tx_fraud"
    )
    return features.with_terminal_features(transactions_df).drop("ts", "tx_fraud")


def label_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of 7-day terminal risk for label delays of 1, 3, 7 and 14 days."""
    return ranking.compute_auc_by_label_delay(
        _materialize_clean_transactions(spark, data_dir, "terminal_id", "tx_fraud")
    )


def build_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from all clean transactions and return the written rows."""
    transactions_path = Dataset(spark, data_dir).path("card_transactions")
    features_df = feature_store.build_features(
        spark, transactions_path, new_scratch_path(spark, "features")
    )
    return features_df.drop("tx_date")


def feature_slice_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill `BACKFILL_DATES` into a date-partitioned feature table and return the events."""
    transactions_path = Dataset(spark, data_dir).path("card_transactions")
    table_path = new_scratch_path(spark, "features")
    backfilled_df = feature_store.backfill_features(
        spark, transactions_path, table_path, *BACKFILL_DATES
    )
    return _as_events(backfilled_df.select("tx_date", *EVENT_FIELDS))


def feature_refresh_after_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the feature table from the arrivals and return the inserted or updated events."""
    dataset = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "features")
    feature_store.build_features(spark, dataset.path("card_transactions"), table_path)
    changes_df = feature_store.refresh_features(
        spark, dataset.path("tx_arrivals"), table_path
    )
    event_changes_df = changes_df.filter("change_kind != 'restated'")
    return _as_events(event_changes_df.select(*EVENT_FIELDS, "change_kind"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time customer and terminal features for each arrival from the history."""
    history_df = materialize(clean_transactions(spark, data_dir))
    return lookup.features_from_history(
        Dataset(spark, data_dir).read("tx_arrivals"), history_df
    )


def customer_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a lookup snapshot of customer features as of the end of the test period."""
    transactions_path = Dataset(spark, data_dir).path("card_transactions")
    snapshot_path = new_scratch_path(spark, "customer-snapshot")
    return feature_store.snapshot_customers(
        spark, transactions_path, snapshot_path, TEST_PERIOD.end
    )


def period_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training, test and validation sets and return their sizes and class balance."""
    features_path = Dataset(spark, data_dir).path("feature_rows")
    return feature_store.split_periods(
        spark, features_path, new_scratch_path(spark, "periods")
    )


def _materialize_clean_transactions(
    spark: SparkSession, data_dir: str, key_col: str, value_col: str
) -> DataFrame:
    clean_df = features.with_ts(clean_transactions(spark, data_dir))
    return materialize(clean_df.select("transaction_id", key_col, "ts", value_col))


def _as_events(df: DataFrame) -> DataFrame:
    """Cast the label from bigint (transaction schema) to int (event schema)."""
    return df.withColumn("tx_fraud", F.col("tx_fraud").try_cast("int"))
