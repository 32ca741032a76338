"""Shared Spark helpers for corpus operators: input cleaning, text batching and scratch tables."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.llm.arrays import group_bounds
from txrisk.session import session_defaults
from txrisk.skew import KeyFilter, broadcast_if_small
from txrisk.sources.workspace import scratch_scope

# Texts are processed in slices of about this size so the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Each step materializes its output, after which its shuffle files only waste disk space.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def column(name: str, table: str | None = None) -> Column:
    """Reference a column by its literal `name`, which may contain dots or backticks."""
    quoted = "`" + name.replace("`", "``") + "`"
    return F.col(f"{table}.{quoted}" if table else quoted)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the smallest `order_by` value per key.

    Duplicates are first detected from the key column alone. Only rows whose key may be duplicated
    are shuffled, so a few duplicates do not add a full shuffle of the texts to every later pass.
    """
    df = df.where(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().where("count > 1")
    if duplicate_keys.isEmpty():
        return df
    key_filter = KeyFilter.of(duplicate_keys, key)
    row = F.struct(*map(column, df.columns))
    first_row = F.min_by(row, F.struct(order_by, F.xxhash64(row.cast("string"))))
    deduplicated = (
        key_filter.possible(df).groupBy(key).agg(first_row.alias("row")).select("row.*")
    )
    return key_filter.ruled_out(df).union(deduplicated)


def sanitised_text() -> Column:
    """Return the `text` column as non-null, valid UTF-8, as Arrow's string functions require."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `sanitised_text`, deduplicated by `doc_id`."""
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), sanitised_text())
    )


def total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in the materialized table `excluded`."""
    excluded_ids = broadcast_if_small(excluded.select("doc_id"))
    remaining = deduplicate_by_key(docs).join(excluded_ids, "doc_id", "left_anti")
    return remaining.select(*map(column, docs.columns))


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about `SLICE_BYTES` of `text`."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(group_bounds(ends // SLICE_BYTES)):
            yield batch.slice(start, end - start)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame, func: Callable[[Iterable], Iterator], ddl: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, releasing freed memory to the OS at the end of each task.

    Python workers are reused across tasks and would otherwise stay at their peak memory usage.
    """

    def apply_and_release(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return df.mapInArrow(apply_and_release, ddl)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], ddl: str
) -> DataFrame:
    """Apply `func` to each slice of `df`. It must return a dict of the columns in `ddl`."""
    schema = arrow_schema(ddl)

    def map_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_pydict(func(batch), schema)

    return map_batches(df, map_slices, ddl)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` configured for corpus-sized intermediate tables.

    Materialize an aggregate before joining it back on a potentially skewed key. Spark only splits
    skewed partitions across tasks if both sides of the join come directly from a shuffle.
    """
    with session_defaults(spark, _LOW_DISK_USAGE_CONF), scratch_scope(
        spark
    ) as save_result:
        yield save_result
