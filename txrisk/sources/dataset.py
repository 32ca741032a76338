"""A data directory holding the library's standard tables, each stored as `<name>.parquet`.

A table may be a single Parquet file, a directory of them, or the output of any job.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from txrisk import schemas
from txrisk.settings import Period
from txrisk.sources import raw_files
from txrisk.sources.registry import Registry
from txrisk.sources.tables import filter_by_periods, read_table
from txrisk.sources.topics import ArchiveSource
from txrisk.sources.workspace import new_scratch_path

TABLE_SCHEMAS = {
    "card_transactions": schemas.TRANSACTION_SCHEMA,
    "tx_file_lines": schemas.FILE_LINE_SCHEMA,
    "tx_arrivals": schemas.ARRIVAL_SCHEMA,
    "feature_rows": schemas.FEATURE_ROW_SCHEMA,
    "scoring_messages": schemas.DELIVERED_MESSAGE_SCHEMA,
    "scoring_results": schemas.PUBLISHED_RESULT_SCHEMA,
    "scoring_quarantine": schemas.QUARANTINE_ENTRY_SCHEMA,
    "predict_requests": schemas.REQUEST_SCHEMA,
    "model_versions": schemas.MODEL_VERSION_SCHEMA,
    "run_metrics": schemas.METRIC_ENTRY_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.path(table), TABLE_SCHEMAS[table])

    def features(self, period: Period | None = None) -> DataFrame:
        df = self.read("feature_rows")
        return filter_by_periods(df, period) if period else df

    def restore_files(self) -> str:
        """Write the archived raw lines as text files in a scratch directory and return its path."""
        output_dir = new_scratch_path(self.spark, "files")
        raw_files.write_files(self.read("tx_file_lines"), output_dir)
        return output_dir

    @property
    def registry(self) -> Registry:
        return Registry(self.spark, self.path("model_versions"))

    @property
    def topic(self) -> ArchiveSource:
        return ArchiveSource(self.path("scoring_messages"))
