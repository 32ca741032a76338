"""Tests for Kafka connector options, record decoding and folder topics. No broker is required."""

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tests.compare import collect_records
from tests.rows import NOON, make_df
from txrisk.schemas import DELIVERED_MESSAGE_SCHEMA, KEYED_MESSAGE_SCHEMA
from txrisk.sources.literals import create_small_dataframe
from txrisk.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    build_scram_options,
)

# Dummy broker address and credentials.
TOPIC = KafkaTopic(
    "broker.example:9092", "payments", build_scram_options("scorer", 'made"up')
)
KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


def test_connector_forwards_options_and_disables_fail_on_data_loss():
    reader_options = TOPIC.reader_options()
    writer_options = TOPIC.writer_options()
    assert (reader_options["subscribe"], writer_options["topic"]) == (
        "payments",
        "payments",
    )
    assert reader_options["failOnDataLoss"] == "false"
    for options in (reader_options, writer_options):
        assert options["kafka.bootstrap.servers"] == "broker.example:9092"
        assert options["kafka.sasl.jaas.config"].endswith(
            r'username="scorer" password="made\"up";'
        )


@pytest.mark.parametrize(
    "reader, read", [(DataStreamReader, "watch"), (DataFrameReader, "delivered")]
)
def test_reader_defaults_to_earliest_offset(spark, monkeypatch, reader, read):
    captured_options = []
    monkeypatch.setattr(
        reader,
        "options",
        lambda self, **options: captured_options.append(options) or self,
    )
    monkeypatch.setattr(
        reader, "load", lambda _: create_small_dataframe(spark, [], KAFKA_RECORD_SCHEMA)
    )
    for topic in (
        TOPIC,
        KafkaTopic(TOPIC.servers, TOPIC.topic, {"startingOffsets": "latest"}),
    ):
        assert getattr(topic, read)(spark).columns == DELIVERED_MESSAGE_SCHEMA.names
    assert [options["startingOffsets"] for options in captured_options] == [
        "earliest",
        "latest",
    ]
    assert TOPIC.reader_options().items() < captured_options[0].items()
    assert ("maxOffsetsPerTrigger" in captured_options[0]) == (read == "watch")


def test_topic_str_and_repr_omit_credentials():
    assert "made" not in f"{TOPIC} {TOPIC!r}"


def test_same_offset_in_different_partitions_gets_distinct_message_ids(spark):
    raw_df = create_small_dataframe(
        spark,
        [(b"1", "ü".encode(), 0, 5, NOON), (None, None, 1, 5, NOON)],
        KAFKA_RECORD_SCHEMA,
    )
    first, second = collect_records(from_kafka_records(raw_df))
    assert list(first) == DELIVERED_MESSAGE_SCHEMA.names
    assert (first["msg_key"], first["msg_value"], second["msg_value"]) == (
        "1",
        "ü",
        None,
    )
    assert first["message_id"] != second["message_id"]


def test_folder_topic_used_as_streaming_sink_rejects_other_writers(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    messages_df = make_df(spark, [{"key": "1", "value": "{}"}], KEYED_MESSAGE_SCHEMA)
    topic.batch_writer(spark)(messages_df, 0)
    with pytest.raises(ValueError, match="only writer"):
        topic.append(messages_df)
    assert topic.read(spark).count() == 1


def test_folder_topic_is_empty_before_first_batch(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    topic.batch_writer(spark)
    assert topic.read(spark).collect() == []
