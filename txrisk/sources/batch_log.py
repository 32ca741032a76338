"""Append-only Parquet tables written as numbered batches, such as streaming micro-batches."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.sources import filesystem, parquet
from txrisk.sources.literals import create_small_dataframe

_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class BatchLog:
    """A directory of `batch=N` Parquet partitions, each committed atomically.

    A write never modifies earlier batches, so a failure loses no committed data and write cost
    scales with the batch rather than the table. If `key` is set, rows have upsert semantics:
    each replaces the row with the same key from earlier batches.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "BatchLog | None":
        """Open the log at `path`, or return None if it does not exist."""
        if not filesystem.exists(spark, f"{path}/{_LAYOUT_FILE}"):
            return None
        layout = json.loads(filesystem.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
        return cls(
            spark, path, StructType.fromJson(layout["schema"]), tuple(layout["key"])
        )

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, schema: StructType, key: Sequence[str] = ()
    ) -> "BatchLog":
        """Create an empty log at `path`, or reuse an existing one with the same schema and key."""
        batch_log = cls(spark, path, schema.toNullable(), tuple(key))
        existing_log = cls.open(spark, path)
        if existing_log is None:
            layout = json.dumps(
                {"schema": batch_log.schema.jsonValue(), "key": batch_log.key}
            )
            filesystem.create_text_atomically(spark, f"{path}/{_LAYOUT_FILE}", layout)
        elif (existing_log.schema.simpleString(), existing_log.key) != (
            schema.simpleString(),
            batch_log.key,
        ):
            raise ValueError(f"{path} holds a table with other columns or another key")
        return batch_log

    def batch_ids(self) -> list[int]:
        names = filesystem.list_folders_containing(
            self.spark, self._folder("*"), "_SUCCESS"
        )
        return sorted(int(name.removeprefix("batch=")) for name in names)

    def folders(self) -> list[str]:
        return [self._folder(batch_id) for batch_id in self.batch_ids()]

    def has(self, batch_id: int) -> bool:
        return filesystem.is_committed(self.spark, self._folder(batch_id))

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently write `rows` as batch `batch_id` and return the committed batch.

        A restarted stream replays its last batch. The replayed rows are still evaluated, because
        streaming state only advances when they are, but they are not written again.
        """
        if self.has(batch_id + 1):
            raise ValueError(
                f"{self.path} is past batch {batch_id}: is this its checkpoint?"
            )
        if self.has(batch_id):
            rows.write.mode("overwrite").format("noop").save()
        else:
            parquet.write(rows.to(self.schema), self._folder(batch_id), "overwrite")
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        return self._scan([batch_id]).drop("batch")

    def append(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as the next batch and return the committed batch."""
        return self.write(rows, max(self.batch_ids(), default=-1) + 1)

    def entries(self, before: int | None = None) -> DataFrame:
        """Return the stored rows with their `batch` column. May include superseded rows."""

        def get_batch_ids(batch_log: BatchLog) -> list[int]:
            return [n for n in batch_log.batch_ids() if before is None or n < before]

        snapshot_id = max(get_batch_ids(self._snapshots), default=-1)
        incremental_df = self._scan([n for n in get_batch_ids(self) if n > snapshot_id])
        return (
            incremental_df
            if snapshot_id < 0
            else self._snapshots._scan([snapshot_id]).union(incremental_df)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to batch `before`."""
        df = self.entries(before)
        if self.key:
            value_cols = [name for name in self.schema.names if name not in self.key]
            df = df.groupBy(*self.key).agg(
                *[F.max_by(c, "batch").alias(c) for c in value_cols]
            )
        return df.select(*self.schema.names)

    def compact(self) -> None:
        """Compact the committed batches into a snapshot that subsequent reads start from.

        Nothing is deleted, so this is safe to run concurrently with a stream and its readers.
        """
        last_batch_id = max(self.batch_ids(), default=None)
        if last_batch_id is not None and not self._snapshots.has(last_batch_id):
            self._snapshots.write(
                self.read(before=last_batch_id + 1).hint("rebalance"), last_batch_id
            )

    @property
    def _snapshots(self) -> "BatchLog":
        return BatchLog(self.spark, f"{self.path}/_snapshots", self.schema)

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/batch={batch_id}"

    def _scan(self, batch_ids: list[int]) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch", "long")
        if not batch_ids:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[self._folder(n) for n in batch_ids])
