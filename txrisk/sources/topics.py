"""Keyed message sources and sinks: Kafka topics, file-backed topics and topic archives.

Messages are written as (`key`, `value`) and read with `DELIVERED_MESSAGE_SCHEMA`.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.schemas import DELIVERED_MESSAGE_SCHEMA, KEYED_MESSAGE_SCHEMA
from txrisk.sources import filesystem, parquet
from txrisk.sources.batch_log import BatchLog
from txrisk.sources.pacing import MESSAGES_PER_CORE, get_file_rate_limits

BatchWriter = Callable[[DataFrame, int], object]

# A Kafka message ID packs the offset into this many low bits and the partition into the high bits.
_OFFSET_BITS = 47

# Subdirectory for messages added manually to a file-backed topic that a stream publishes to.
_AMENDED = "amended"


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, **rate_limits: str
) -> DataFrame:
    """Stream the Parquet files that land in a directory, or a single Parquet file."""
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so turn the file name into a glob.
        parent_dir, slash, file_name = path.rpartition("/")
        path = f"{parent_dir}{slash}{{{file_name}}}"
    reader = spark.readStream.schema(schema).options(
        **get_file_rate_limits(spark, rate_limits)
    )
    return reader.parquet(path, recursiveFileLookup=True)


class Source(ABC):
    """A message source. `order` lists the columns that sort messages by arrival."""

    order: ClassVar[tuple[str, ...]] = ("arrived_at", "message_id")

    @abstractmethod
    def watch(self, spark: SparkSession, **options: str) -> DataFrame:
        """Read the messages as a streaming DataFrame."""

    @abstractmethod
    def delivered(self, spark: SparkSession) -> DataFrame:
        """Read the messages delivered so far as a batch DataFrame."""


class Sink(ABC):
    """A message sink."""

    @abstractmethod
    def append(self, messages: DataFrame) -> None:
        """Publish a DataFrame of messages."""

    @abstractmethod
    def batch_writer(self, spark: SparkSession) -> BatchWriter:
        """Return a `foreachBatch` function that publishes one micro-batch."""

    def amend(self, messages: DataFrame) -> None:
        """Backfill messages missed by the topic's regular writer, which may be a stream."""
        self.append(messages)


class Topic(Source, Sink):
    """A topic that acts as both a message source and a sink."""


@dataclass(frozen=True)
class ArchiveSource(Source):
    """A Parquet archive of delivered messages with their original partitions and offsets."""

    path: str

    def watch(self, spark: SparkSession, **options: str) -> DataFrame:
        return read_table_stream(spark, self.path, DELIVERED_MESSAGE_SCHEMA, **options)

    def delivered(self, spark: SparkSession) -> DataFrame:
        return parquet.read(spark, self.path, DELIVERED_MESSAGE_SCHEMA)


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by key/value Parquet files. Each micro-batch is published exactly once.

    Messages are ordered by file modification time, file path and row index.
    """

    path: str
    order = ("arrived_at", "msg_file", "msg_offset", "message_id")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the keys and values published so far."""
        return self.delivered(spark).selectExpr("msg_key AS key", "msg_value AS value")

    def watch(self, spark: SparkSession, **options: str) -> DataFrame:
        return _with_message_metadata(
            read_table_stream(spark, self.path, KEYED_MESSAGE_SCHEMA, **options)
        )

    def delivered(self, spark: SparkSession) -> DataFrame:
        paths = [self.path]
        amended_path = f"{self.path}/{_AMENDED}"
        if batch_log := BatchLog.open(spark, self.path):
            paths = batch_log.folders() + [amended_path] * filesystem.exists(
                spark, amended_path
            )
        reader = spark.read.schema(KEYED_MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return _with_message_metadata(reader.parquet(*paths))

    def amend(self, messages: DataFrame) -> None:
        batch_log = BatchLog.open(messages.sparkSession, self.path)
        FolderTopic(f"{self.path}/{_AMENDED}" if batch_log else self.path).append(
            messages
        )

    def append(self, messages: DataFrame) -> None:
        if BatchLog.open(messages.sparkSession, self.path):
            raise ValueError(
                f"{self.path} belongs to a stream, which must be its only writer"
            )
        parquet.write(messages.select(*KEYED_MESSAGE_SCHEMA.names), self.path, "append")

    def batch_writer(self, spark: SparkSession) -> BatchWriter:
        return BatchLog.create(spark, self.path, KEYED_MESSAGE_SCHEMA).write


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector.

    `options` are passed to the connector unchanged. They may contain credentials, so they are
    excluded from `repr` and never logged. Delivery is at-least-once: after a restart, consumers
    may see the last batch again and should deduplicate by key.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        """Return reader options. By default, start at the earliest offset and skip expired ones."""
        defaults = {"startingOffsets": "earliest", "failOnDataLoss": "false"}
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
        }
        return {**connection_options, **defaults, **self.options}

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }

    def watch(self, spark: SparkSession, **options: str) -> DataFrame:
        cores = spark.sparkContext.defaultParallelism
        # Without `minPartitions`, each Kafka partition is one task, so skew delays the whole batch.
        defaults = {
            "minPartitions": cores,
            "maxOffsetsPerTrigger": cores * MESSAGES_PER_CORE,
        }
        options = defaults | self.reader_options() | options
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def delivered(self, spark: SparkSession) -> DataFrame:
        options = {
            "minPartitions": spark.sparkContext.defaultParallelism
        } | self.reader_options()
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def append(self, messages: DataFrame) -> None:
        writer = messages.select(*KEYED_MESSAGE_SCHEMA.names).write.format("kafka")
        writer.options(**self.writer_options()).mode("append").save()

    def batch_writer(self, spark: SparkSession) -> BatchWriter:
        return lambda messages, _batch_id: self.append(messages)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to `DELIVERED_MESSAGE_SCHEMA`."""
    partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + F.col("offset")).alias("message_id"),
        F.col("partition").alias("msg_shard"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def build_scram_options(
    user: str, password: str, protocol: str = "SASL_SSL"
) -> dict[str, str]:
    """Build `KafkaTopic` options for SCRAM-SHA-512 authentication."""
    user, password = (re.sub(r'(["\\])', r"\\\1", text) for text in (user, password))
    login_module = "org.apache.kafka.common.security.scram.ScramLoginModule"
    return {
        "kafka.security.protocol": protocol,
        "kafka.sasl.mechanism": "SCRAM-SHA-512",
        "kafka.sasl.jaas.config": f'{login_module} required username="{user}" password="{password}";',
    }


def _with_message_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("message_id"),
        F.hash("_metadata.file_path").alias("msg_shard"),
        F.col("_metadata.row_index").alias("msg_offset"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("_metadata.file_path").alias("msg_file"),
    )
