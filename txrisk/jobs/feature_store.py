"""Jobs that build, backfill and incrementally refresh the feature table."""

from contextlib import AbstractContextManager
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.jobs.ingest import read_clean
from txrisk.jobs.paths import overwrites
from txrisk.operators import cleaning, feature_stats
from txrisk.operators.arrivals import compute_feature_upserts
from txrisk.operators.features import customer_snapshot, build_feature_table, with_ts
from txrisk.schemas import TRANSACTION_COLUMNS
from txrisk.session import session_defaults
from txrisk.settings import (
    TEST_PERIOD,
    TRAINING_PERIOD,
    VALIDATION_PERIOD,
    FEATURE_WINDOWS,
    Period,
    FeatureWindows,
    utc,
)
from txrisk.sources import filesystem, tables
from txrisk.sources.workspace import materialize, scratch_scope

# The label delay cannot be inferred from the schema, so the window config goes in a sidecar file.
_WINDOWS_FILE = "_windows"

# Feature rows are wide and each change writes them twice. Parquet v2 delta-encodes ids and times.
_PARQUET_COMPRESSION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
}

# Number of feature rows that one task can sort in memory.
_ROWS_PER_TASK = 1_000_000


@overwrites("target")
def build_features(
    spark: SparkSession,
    transactions: str,
    target: str,
    windows: FeatureWindows = FEATURE_WINDOWS,
    is_clean: bool = False,
) -> DataFrame:
    """Build features for all transactions and overwrite the date-partitioned feature table."""
    source_df = tables.read_table(spark, transactions).select(*TRANSACTION_COLUMNS)
    with _scoped_write_conf(source_df), scratch_scope(spark):
        clean_df = (
            source_df
            if is_clean
            else materialize(cleaning.clean_materialized(source_df))
        )
        written_df = tables.write_by_date(
            build_feature_table(clean_df, windows), target, like=clean_df
        )
    _write_windows_metadata(spark, target, windows)
    return written_df


@overwrites("table")
def backfill_features(
    spark: SparkSession,
    transactions: str,
    table: str,
    first: date,
    last: date,
    windows: FeatureWindows = FEATURE_WINDOWS,
    is_clean: bool = False,
) -> DataFrame:
    """Rebuild only the feature table's date partitions from `first` to `last`, inclusive."""
    if last < first:
        raise ValueError(f"the last date ({last}) lies before the first ({first})")
    _check_windows(spark, table, windows)
    source_df = tables.read_table(spark, transactions)
    with session_defaults(spark, _PARQUET_COMPRESSION_CONF), scratch_scope(spark):
        backfill_df = features_for_dates(source_df, first, last, windows, is_clean)
        written_df = tables.overwrite_date_partitions(backfill_df, table, first, last)
    _write_windows_metadata(spark, table, windows)
    return written_df


@overwrites("table")
def refresh_features(
    spark: SparkSession,
    arrivals: str,
    table: str,
    windows: FeatureWindows = FEATURE_WINDOWS,
) -> DataFrame:
    """Upsert and return the feature rows changed by the incoming transactions."""
    _check_windows(spark, table, windows)
    existing_df = tables.read_table(spark, table)
    arrivals_df = tables.read_table(spark, arrivals)
    with _scoped_write_conf(existing_df), scratch_scope(spark) as retain:
        upserts_df = retain(compute_feature_upserts(existing_df, arrivals_df, windows))
        tables.upsert(upserts_df.drop("change_kind"), table)
    return upserts_df


@overwrites("target")
def snapshot_customers(
    spark: SparkSession,
    transactions: str,
    target: str,
    moment: datetime,
    windows: FeatureWindows = FEATURE_WINDOWS,
    is_clean: bool = False,
) -> DataFrame:
    """Write each customer's spending features as of `moment`, overwriting the previous snapshot."""
    clean_df = with_ts(read_clean(spark, transactions, is_clean))
    return tables.write_table(customer_snapshot(clean_df, utc(moment), windows), target)


@overwrites("target")
def split_periods(
    spark: SparkSession,
    features: str,
    target: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    validation: Period = VALIDATION_PERIOD,
) -> DataFrame:
    """Write the train, test and validation splits to matching subdirectories and return a summary.

    The summary's last row, 'neither', covers the rows outside the training and test periods.
    """
    periods = {"train": training, "test": test, "validation": validation}
    for name, period in periods.items():
        tables.write_table(
            tables.read_periods(spark, features, period), f"{target}/{name}"
        )
    predicates = {name: period.holds() for name, period in periods.items()}
    predicates["neither"] = ~(predicates["train"] | predicates["test"])
    return feature_stats.summarize_periods(
        tables.read_table(spark, features), predicates
    )


def features_for_dates(
    transactions: DataFrame,
    first: date,
    last: date,
    windows: FeatureWindows,
    is_clean: bool,
) -> DataFrame:
    """Compute features for a date range from its lookback window. Results match a full build."""
    lookback_period = Period.of(
        first - timedelta(windows.reach_days), datetime.combine(last, time.max)
    )
    if is_clean:
        history_df = tables.filter_by_periods(transactions, lookback_period).select(
            *TRANSACTION_COLUMNS
        )
    else:
        # Deduplication keeps the earliest row per id, so only later rows can be pruned beforehand.
        clean_df = cleaning.clean(
            transactions.filter(F.col("tx_datetime") <= lookback_period.end)
        )
        history_df = materialize(tables.filter_by_periods(clean_df, lookback_period))
    return build_feature_table(history_df, windows).filter(F.col("ts") >= utc(first))


def _scoped_write_conf(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily set compression and enough shuffle partitions to sort `df` without spilling."""
    spark = df.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        df.count() // _ROWS_PER_TASK,
    )
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_partitions)
    }
    return session_defaults(spark, _PARQUET_COMPRESSION_CONF | shuffle_conf)


def _write_windows_metadata(
    spark: SparkSession, table: str, windows: FeatureWindows
) -> None:
    if not filesystem.exists(spark, f"{table}/{_WINDOWS_FILE}"):
        filesystem.create_text_atomically(
            spark, f"{table}/{_WINDOWS_FILE}", str(windows)
        )


def _check_windows(spark: SparkSession, table: str, windows: FeatureWindows) -> None:
    metadata_path = f"{table}/{_WINDOWS_FILE}"
    stored_windows = filesystem.exists(spark, metadata_path) and filesystem.read_text(
        spark, metadata_path
    )
    if stored_windows and stored_windows != str(windows):
        raise ValueError(
            f"{table} has {stored_windows}, which cannot be mixed with {windows}"
        )
