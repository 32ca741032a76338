"""Jobs that ingest raw files and incoming transactions into the clean table."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.paths import overwrites
from txrisk.operators import arrivals as arrival_ops
from txrisk.operators import cleaning, features
from txrisk.operators.running import with_row_positions
from txrisk.schemas import TRANSACTION_COLUMNS
from txrisk.skew import broadcast_if_small
from txrisk.sources import parquet, raw_files
from txrisk.sources.tables import DATE, read_table, upsert, write_by_date, write_table
from txrisk.sources.workspace import scratch_scope


@overwrites("target")
def clean_files(spark: SparkSession, files: str, target: str) -> DataFrame:
    """Clean a directory of raw transaction files and overwrite the clean table."""
    return write_by_date(
        cleaning.clean(raw_files.read_files(spark, files)), target
    ).drop(DATE)


@overwrites("target")
def clean_table(spark: SparkSession, transactions: str, target: str) -> DataFrame:
    """Clean a typed transaction table and overwrite the clean table."""
    return write_by_date(cleaning.clean(read_table(spark, transactions)), target).drop(
        DATE
    )


@overwrites("target")
def reject_lines(spark: SparkSession, lines: str, target: str) -> DataFrame:
    """Write the archived raw lines that cleaning rejects, with reasons, for the data provider."""
    with scratch_scope(spark):
        return write_table(cleaning.rejected_lines(read_table(spark, lines)), target)


@overwrites("table")
def merge_arrivals(spark: SparkSession, arrivals: str, table: str) -> DataFrame:
    """Upsert new, late-arriving and corrected transactions into the clean table.

    Only changed date partitions are rewritten, so replaying the same arrivals is a no-op. Returns
    the merged table with each row's `change_kind`: 'inserted', 'updated' or 'unchanged'.
    """
    arrivals_df = arrival_ops.get_latest_valid_arrivals(read_table(spark, arrivals))
    with scratch_scope(spark) as retain:
        upserts_df = retain(
            arrival_ops.detect_changes(read_table(spark, table), arrivals_df).drop(
                "before"
            )
        )
    upsert(upserts_df.drop("change_kind"), table)
    change_kinds_df = broadcast_if_small(
        upserts_df.select("transaction_id", "change_kind")
    )
    merged_df = read_table(spark, table).select(*TRANSACTION_COLUMNS)
    return merged_df.join(change_kinds_df, "transaction_id", "left").fillna(
        {"change_kind": "unchanged"}
    )


@overwrites("target")
def export_in_time_order(
    spark: SparkSession, transactions: str, target: str, is_clean: bool = False
) -> DataFrame:
    """Export clean transactions with row numbers to files whose paths sort chronologically."""
    clean_df = features.with_ts(read_clean(spark, transactions, is_clean)).select(
        "transaction_id", "ts", "customer_id", "terminal_id", "tx_amount", "tx_fraud"
    )
    with scratch_scope(spark):
        numbered_df = with_row_positions(clean_df, ["ts", "transaction_id"])
        # One file per block, in a padded directory: Spark's part numbers overflow their padding.
        write_options = {"maxRecordsPerFile": "0", "partitionOverwriteMode": "static"}
        parquet.write(numbered_df, target, "overwrite", ["block"], **write_options)
    return parquet.read(spark, target, numbered_df.schema).drop("block")


def read_clean(spark: SparkSession, transactions: str, is_clean: bool) -> DataFrame:
    """Read a transaction table and clean it, unless `is_clean` marks it as already clean."""
    df = read_table(spark, transactions).select(*TRANSACTION_COLUMNS)
    return df if is_clean else cleaning.clean(df)
