"""Raw transaction files: nine-column CSV with `#` comment lines.

A missing, empty or malformed field becomes null without affecting the other fields. Fields after
the ninth are ignored. Timestamps are UTC, and hour 24 is invalid.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.schemas import TRANSACTION_SCHEMA
from txrisk.sources.pacing import get_file_rate_limits

COMMENT_PREFIX = "#"

# Fields are never quoted; with quoting on, an unmatched quote would consume the rest of the line.
_CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "quote": "",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "enableDateTimeParsingFallback": "false",
    "ignoreTrailingWhiteSpace": "true",
}


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse the files under `path` into typed rows, skipping blank and comment lines."""
    return _typed(spark.read.text(path, lineSep="\n"))


def read_files_stream(spark: SparkSession, path: str, **rate_limits: str) -> DataFrame:
    """Stream the files that land under `path`, parsing them as `read_files` does."""
    return _typed(
        spark.readStream.options(**get_file_rate_limits(spark, rate_limits)).text(
            path, lineSep="\n"
        )
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the metadata of files under `path` to detect additions, changes and deletions.

    File contents are not read.
    """
    files_df = spark.read.format("binaryFile").load(path)
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def write_files(lines_df: DataFrame, path: str) -> None:
    """Restore archived lines (`line_text`) as text files in a new directory."""
    lines_df.select("line_text").write.text(path)


def is_data_line() -> Column:
    return ~F.col("line_text").startswith(COMMENT_PREFIX) & (F.trim("line_text") != "")


def with_parsed_columns(lines_df: DataFrame) -> DataFrame:
    """Parse each data line and add the nine typed transaction columns."""
    # The CSV parser fails on lines with too many fields, so drop the extra fields first.
    truncated_line = F.substring_index("line_text", ",", len(TRANSACTION_SCHEMA))
    fields = F.from_csv(truncated_line, TRANSACTION_SCHEMA.toDDL(), _CSV_OPTIONS)
    # With `inline` each line is parsed once; a projection would be copied into downstream filters.
    parsed_df = lines_df.select("*", F.inline(F.array(fields)))
    amount = F.col("tx_amount")
    # Spark parses "Inf" and "Infinity" as doubles, but they are not valid amounts.
    return parsed_df.withColumn(
        "tx_amount", F.when(F.abs(amount) != float("inf"), amount)
    )


def _typed(text_df: DataFrame) -> DataFrame:
    line = F.col("value")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    lines_df = text_df.select(line_without_cr.alias("line_text"))
    return with_parsed_columns(lines_df.filter(is_data_line())).drop("line_text")
