"""The metric log: an append-only Parquet table of the metrics reported by each run."""

import logging
import math
import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.schemas import METRIC_ENTRY_SCHEMA
from txrisk.sources import filesystem, parquet
from txrisk.sources.literals import create_small_dataframe

log = logging.getLogger(__name__)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    if not filesystem.exists(spark, path):
        return create_small_dataframe(spark, [], METRIC_ENTRY_SCHEMA)
    return spark.read.schema(METRIC_ENTRY_SCHEMA).parquet(path)


def new_run_id() -> str:
    return uuid.uuid4().hex


def log_run(
    spark: SparkSession,
    path: str,
    run_id: str,
    experiment: str,
    metrics: Mapping[str, float | None],
) -> None:
    """Append one run's `metrics`. An undefined metric is logged as NaN."""
    now = datetime.now(timezone.utc)
    last_entry_id = read_metrics(spark, path).agg(F.max("entry_id")).first()[0] or 0
    entries = [
        (entry_id, run_id, experiment, name, math.nan if value is None else value, now)
        for entry_id, (name, value) in enumerate(metrics.items(), last_entry_id + 1)
    ]
    # Write a single file so that a run's metrics become visible atomically.
    parquet.write(
        create_small_dataframe(spark, entries, METRIC_ENTRY_SCHEMA).coalesce(1),
        path,
        "append",
    )
    log.info("%s run %s: %s", experiment, run_id, dict(metrics))
