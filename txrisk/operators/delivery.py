"""Message delivery audits for a topic. No single task processes an entire shard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import sum_if
from txrisk.operators.events import decode_messages
from txrisk.operators.running import greatest_before
from txrisk.sources.workspace import materialize


def audit_messages(messages: DataFrame) -> DataFrame:
    """Count invalid messages per shard, and valid ones that are redelivered, wrongly keyed or late.

    A message is redelivered if its transaction also appears at a lower offset. Its lateness is
    how far its event time lags the maximum event time at lower offsets.
    """
    is_valid = F.col("valid")
    key_matches = F.col("msg_key").eqNullSafe(F.col("transaction_id").cast("string"))
    decoded = materialize(
        decode_messages(messages).select(
            "msg_shard",
            "msg_offset",
            "transaction_id",
            "ts",
            is_valid,
            key_matches.alias("right_key"),
        )
    )
    counts = decoded.groupBy("msg_shard").agg(
        F.count("*").alias("n_messages"),
        F.count_if(~is_valid).alias("n_invalid"),
        F.count_if(is_valid & ~F.col("right_key")).alias("n_wrong_key"),
    )

    redeliveries = (
        decoded.filter(is_valid)
        .groupBy("msg_shard", "transaction_id", "msg_offset")
        .count()
        .groupBy("msg_shard", "transaction_id")
        .agg((F.sum("count") - F.min_by("count", "msg_offset")).alias("again"))
        .groupBy("msg_shard")
        .agg(F.sum("again").alias("n_redelivered"))
    )

    event_times = (
        decoded.filter(is_valid).groupBy("msg_shard", "msg_offset", "ts").count()
    )
    lag_micros = F.unix_micros("greatest_before") - F.unix_micros("ts")
    lateness = (
        greatest_before(event_times, ["msg_shard"], "msg_offset", "ts")
        .groupBy("msg_shard")
        .agg(
            sum_if(lag_micros > 0, "count").alias("n_late"),
            F.floor(F.greatest(F.max(lag_micros), F.lit(0)) / 10**6).alias(
                "max_late_seconds"
            ),
        )
    )
    return (
        counts.join(redeliveries, "msg_shard", "left")
        .join(lateness, "msg_shard", "left")
        .fillna(0)
        .select(
            "msg_shard",
            "n_messages",
            "n_invalid",
            "n_redelivered",
            "n_wrong_key",
            "n_late",
            "max_late_seconds",
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each shard's missing offset ranges, with the arrival times of the adjacent messages."""
    offsets = messages.groupBy("msg_shard", "msg_offset").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.struct("msg_offset", F.max("arrived_at").alias("arrived_at")).alias("place"),
    )
    return (
        greatest_before(offsets, ["msg_shard"], "msg_offset", "place")
        .selectExpr(
            "msg_shard",
            "greatest_before.msg_offset + 1 AS first_lost",
            "msg_offset - 1 AS last_lost",
            "msg_offset - greatest_before.msg_offset - 1 AS n_lost",
            "greatest_before.arrived_at AS lost_after",
            "arrived_at AS lost_before",
        )
        .filter("n_lost > 0")
    )
