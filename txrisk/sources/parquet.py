"""Shared Parquet read and write helpers for all tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txrisk.session import session_defaults

# Spark's default, INT96, has no column statistics, so timestamp filters could not skip row groups.
_TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
_DISABLE_NTZ_INFERENCE_CONF = {"spark.sql.parquet.inferTimestampNTZ.enabled": "false"}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Some clusters disable the `_SUCCESS` marker, but it is needed to detect partially written batches.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file or directory, treating timestamps without a time zone as UTC."""
    # Cap listing parallelism: by default, Spark launches one task per date partition to list it.
    listing_conf = {
        _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
    }
    with session_defaults(spark, _DISABLE_NTZ_INFERENCE_CONF | listing_conf):
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def write(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write `rows` to `path`.

    Dictionary encoding is disabled for high-cardinality columns (IDs, timestamps and amounts),
    because attempting it on them takes a third of the write time.
    """
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in rows.dtypes
        if dtype in ("double", "timestamp")
        or name.endswith(("_id", "_seconds", "_datetime"))
    }
    writer = rows.write.mode(mode).options(
        **encoding_options, **_SUCCESS_MARKER_OPTIONS, **options
    )
    with session_defaults(rows.sparkSession, _TIMESTAMP_MICROS_CONF):
        writer.parquet(path, partitionBy=list(partition_by) or None)
