"""Read, overwrite and upsert Parquet tables.

Transaction tables are partitioned by UTC date and readable as plain Parquet. An update rewrites
only the affected partitions. Their new contents are first staged in a write-ahead journal inside
the table, so a failure at any point loses no rows: `read_table` reads those partitions from the
journal, and the next update first completes the interrupted one.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.functions import clock
from txrisk.session import session_defaults
from txrisk.settings import Period
from txrisk.skew import anti_join_parts, semi_join
from txrisk.sources import filesystem, parquet
from txrisk.sources.batch_log import BatchLog
from txrisk.sources.workspace import scratch_scope

PRIMARY_KEY = "transaction_id"
DATE = "tx_date"

# A journal is pending from when its dates file is written until it is deleted or marked as applied.
_JOURNAL = "_journal-"
_DATES = "_dates.json"
_APPLIED = "_applied"

# File open overhead dominates for small date partitions, so write even small tables in parallel.
_SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"
}

# A task writing to many date partitions concurrently buffers a row group in memory for each.
_MAX_OPEN_FILES = 200
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES),
    "parquet.block.size": str(2**20),
}


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current rows of a Parquet file or directory, or of any table the jobs write.

    An explicit `schema` selects the columns and avoids schema inference.
    """
    is_dir = not filesystem.is_file(spark, path)
    if batch_log := is_dir and BatchLog.open(spark, path):
        return batch_log.read().to(schema or batch_log.schema)
    if journal_path := is_dir and _find_pending_journal(spark, path):
        journal_df = read_table(spark, journal_path, schema)
        existing_df = parquet.read(spark, path, journal_df.schema)
        return existing_df.filter(
            ~F.col(DATE).isin(_read_journal_dates(spark, journal_path))
        ).unionByName(journal_df)
    return parquet.read(spark, path, schema)


def read_periods(spark: SparkSession, path: str, *periods: Period) -> DataFrame:
    return filter_by_periods(read_table(spark, path), *periods)


def filter_by_periods(rows: DataFrame, *periods: Period) -> DataFrame:
    """Keep rows whose timestamp is in any of `periods`, pruning date partitions if present."""
    predicate = F.lit(False)
    for period in periods:
        in_period = period.holds(_time_column(rows))
        if DATE in rows.columns:
            in_period &= F.col(DATE).between(period.start.date(), period.end.date())
        predicate |= in_period
    return rows.filter(predicate)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return the written table."""
    parquet.write(rows, path, "overwrite")
    return parquet.read(rows.sparkSession, path, rows.schema)


def with_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn(DATE, clock.utc_date(_time_column(rows)))


def write_by_date(
    rows: DataFrame, path: str, like: DataFrame | None = None
) -> DataFrame:
    """Like `write_table`, but partition by the UTC date of `ts`, falling back to `tx_datetime`.

    `like` is a materialized table with the same timestamps, used to estimate the output size.
    If it is large, `rows` may be written without a shuffle.
    """
    rows = with_date(rows)
    _write_date_partitions(
        [rows], path, like is not None and _should_write_file_per_core(with_date(like))
    )
    return parquet.read(rows.sparkSession, path, rows.schema)


def overwrite_date_partitions(
    rows: DataFrame, path: str, start_date: date, end_date: date
) -> DataFrame:
    """Overwrite the partitions in the inclusive date range with `rows` and read them back."""
    spark = rows.sparkSession
    in_range = F.col(DATE).between(start_date, end_date)
    if not filesystem.exists(spark, path):
        return write_by_date(rows, path).filter(in_range)
    rows = with_date(rows).filter(in_range)
    existing_df = _recover_and_read_table(path, rows)
    dates = [
        start_date + timedelta(days) for days in range((end_date - start_date).days + 1)
    ]
    _commit_date_partitions([rows.select(existing_df.columns)], path, dates)
    return parquet.read(spark, path, existing_df.schema).filter(in_range)


def upsert(rows: DataFrame, path: str) -> None:
    """Upsert the materialized `rows` into the table at `path`, matching on transaction ID."""
    rows = with_date(rows)
    existing_df = _recover_and_read_table(path, rows)
    ids_df = rows.select(PRIMARY_KEY)
    with scratch_scope(rows.sparkSession):
        if dates := _collect_distinct_dates(rows):
            other_dates_df = existing_df.filter(
                ~F.col(DATE).isin(dates).eqNullSafe(True)
            )
            if not other_dates_df.isEmpty():
                dates += _collect_distinct_dates(
                    semi_join(other_dates_df, ids_df, PRIMARY_KEY)
                )
            affected_df = existing_df.filter(F.col(DATE).isin(dates))
            dfs = [
                df.select(existing_df.columns)
                for df in (*anti_join_parts(affected_df, ids_df, PRIMARY_KEY), rows)
            ]
            _commit_date_partitions(
                dfs,
                path,
                dates,
                _should_write_file_per_core(affected_df.unionByName(rows)),
            )


def _collect_distinct_dates(rows: DataFrame) -> list[date]:
    return [day for (day,) in rows.select(DATE).distinct().collect()]


def _time_column(rows: DataFrame) -> str:
    return "ts" if "ts" in rows.columns else "tx_datetime"


def _should_write_file_per_core(materialized_df: DataFrame) -> bool:
    """Return whether each core can keep one file open per date, with enough rows per file."""
    spark = materialized_df.sparkSession
    n_rows, n_dates = materialized_df.agg(F.count("*"), F.count_distinct(DATE)).first()
    n_files = n_dates * spark.sparkContext.defaultParallelism
    min_rows_per_file = int(spark.conf.get("spark.txrisk.fileRows", "10000"))
    return 0 < n_dates < _MAX_OPEN_FILES and n_rows >= n_files * min_rows_per_file


def _write_date_partitions(
    dfs: Sequence[DataFrame], path: str, file_per_core: bool = False
) -> None:
    """Write the union of `dfs` partitioned by date, skipping the shuffle if `file_per_core`."""
    combined_df = reduce(DataFrame.union, dfs)
    sort_cols = (DATE, _time_column(combined_df))
    cores = combined_df.sparkSession.sparkContext.defaultParallelism
    if file_per_core:
        # A coalesced task processes its input partitions sequentially, sorting only one at a time.
        sorted_dfs = [df.sortWithinPartitions(*sort_cols).coalesce(cores) for df in dfs]
        output_df = reduce(DataFrame.union, sorted_dfs)
        conf = _CONCURRENT_WRITERS_CONF
    else:
        # Rebalancing avoids small files and splits a skewed date across multiple tasks.
        output_df = combined_df.hint("rebalance", DATE).sortWithinPartitions(*sort_cols)
        conf = _SMALL_PARTITIONS_CONF
    with session_defaults(combined_df.sparkSession, conf):
        parquet.write(
            output_df, path, "overwrite", [DATE], partitionOverwriteMode="static"
        )
    if not filesystem.glob_exists(combined_df.sparkSession, f"{path}/{DATE}=*"):
        # Empty input creates no partitions, so write an empty file to allow schema inference.
        parquet.write(combined_df.limit(0).drop(DATE), f"{path}/{DATE}=1970-01-01")


def _recover_and_read_table(path: str, rows: DataFrame) -> DataFrame:
    """Apply any pending journal, then read the table and check it is compatible with `rows`."""
    spark = rows.sparkSession
    if BatchLog.open(spark, path):
        raise ValueError(f"{path} belongs to a stream, which must be its only writer")
    if journal_path := _find_pending_journal(spark, path):
        _apply_journal(spark, journal_path, path)
    existing_df = parquet.read(spark, path)
    if not filesystem.glob_exists(spark, f"{path}/{DATE}=*"):
        raise ValueError(
            f"{path} is not stored by date; copy-table --by-date makes such a table"
        )
    if set(rows.dtypes) != set(existing_df.dtypes):
        raise ValueError(f"{path} has other columns than the new rows")
    return existing_df


def _commit_date_partitions(
    dfs: Sequence[DataFrame],
    path: str,
    dates: Collection[date],
    file_per_core: bool = False,
) -> None:
    spark = dfs[0].sparkSession
    journal_path = f"{path}/{_JOURNAL}{uuid.uuid4().hex}"
    _write_date_partitions(dfs, journal_path, file_per_core)
    filesystem.create_text_atomically(
        spark, f"{journal_path}/{_DATES}", json.dumps(list(map(str, dates)))
    )
    _apply_journal(spark, journal_path, path)
    fs, hadoop_path = filesystem.resolve(spark, journal_path)
    fs.delete(hadoop_path, True)


def _apply_journal(spark: SparkSession, journal_path: str, path: str) -> None:
    """Idempotently overwrite the affected date partitions with the journal's contents."""
    journal_df = parquet.read(spark, journal_path)
    parquet.write(
        journal_df, path, "overwrite", [DATE], partitionOverwriteMode="dynamic"
    )
    for partition in (
        f"{DATE}={day}" for day in _read_journal_dates(spark, journal_path)
    ):
        in_table, in_journal = (
            filesystem.exists(spark, f"{root}/{partition}")
            for root in (path, journal_path)
        )
        if in_table and not in_journal:
            parquet.write(
                journal_df.limit(0).drop(DATE), f"{path}/{partition}", "overwrite"
            )
    filesystem.create_text_atomically(spark, f"{journal_path}/{_APPLIED}", "")


def _find_pending_journal(spark: SparkSession, path: str) -> str | None:
    committed, applied = (
        set(filesystem.list_folders_containing(spark, f"{path}/{_JOURNAL}*", marker))
        for marker in (_DATES, _APPLIED)
    )
    return next((f"{path}/{name}" for name in committed - applied), None)


def _read_journal_dates(spark: SparkSession, journal_path: str) -> list[date]:
    iso_dates = json.loads(filesystem.read_text(spark, f"{journal_path}/{_DATES}"))
    return [date.fromisoformat(day) for day in iso_dates]
