"""Default micro-batch rate limits for streaming sources, used unless the caller sets its own."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

BYTES_PER_CORE = 2**28
MESSAGES_PER_CORE = 2_000_000

# For files that must be processed in the same micro-batch.
UNLIMITED_TRIGGER_OPTIONS = {"maxFilesPerTrigger": str(2**31 - 1)}


def get_file_rate_limits(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Mapping[str, str]:
    cores = spark.sparkContext.defaultParallelism
    return overrides or {"maxBytesPerTrigger": str(cores * BYTES_PER_CORE)}
