"""Working folders under the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are written there and not kept on executors, so losing an executor never
loses them.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txrisk.sources import filesystem, parquet

_scratch_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch_tables", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="txrisk-"))
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/txrisk/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, to avoid recomputing a reused plan."""
    return _write_scratch_table(rows, _scratch_tables.get())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch tables that `materialize` created inside the block.

    Yields a variant of `materialize` for results that must outlive the block.
    """
    materialize_in_parent_scope = partial(
        _write_scratch_table, made=_scratch_tables.get()
    )
    scratch_paths: list[str] = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield materialize_in_parent_scope
    finally:
        _scratch_tables.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = filesystem.resolve(spark, path)
            fs.delete(hadoop_path, True)


def _write_scratch_table(rows: DataFrame, made: list[str] | None) -> DataFrame:
    path = new_scratch_path(rows.sparkSession, "scratch")
    if made is not None:
        made.append(path)
    parquet.write(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
