"""Helpers for working with a caller-owned Spark session."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_session(app_name: str) -> SparkSession:
    """Return the active session, or create one from the spark-submit config or local defaults."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName(app_name)
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    if not is_spark_submit:
        local_conf = {
            "spark.ui.enabled": False,
            "spark.sql.shuffle.partitions": os.cpu_count(),
        }
        builder = builder.config(map=local_conf)
    return builder.getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
