"""Maintenance jobs for tables and the model registry."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.paths import overwrites
from txrisk.model import MLlibModel
from txrisk.operators.training import extract_linear_model
from txrisk.sources import tables
from txrisk.sources.batch_log import BatchLog
from txrisk.sources.registry import Registry

log = logging.getLogger(__name__)


@overwrites("target")
def copy_table(
    spark: SparkSession, table: str, target: str, by_date: bool = False
) -> DataFrame:
    """Copy the current snapshot of a table to another path as plain Parquet.

    Existing date partitioning is preserved. `by_date` partitions any transaction table by date.
    """
    df = tables.read_table(spark, table)
    write = (
        tables.write_by_date
        if by_date or tables.DATE in df.columns
        else tables.write_table
    )
    return write(df, target)


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact the batches of a streaming table to keep reads fast as batches accumulate."""
    batch_log = BatchLog.open(spark, table)
    if batch_log is None:
        raise ValueError(f"{table} is not written by a stream")
    batch_log.compact()


def register_model(spark: SparkSession, model_path: str, registry: str) -> int:
    """Register a saved MLlib classifier, possibly trained externally, as the next version.

    If its log-odds are linear in the features, it is registered as weights for faster scoring.
    """
    pipeline_model = PipelineModel.load(model_path)
    model = extract_linear_model(spark, pipeline_model) or MLlibModel(pipeline_model)
    version = Registry(spark, registry).publish(model, source=model_path)
    log.info("registered version %d", version)
    return version


def serve_version(spark: SparkSession, registry: str, version: int) -> None:
    """Set a registered model version as the serving version, for promotion or rollback."""
    Registry(spark, registry).serve(version)
