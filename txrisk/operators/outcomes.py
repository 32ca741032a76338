"""Reconcile a scorer's input topic with its published results and quarantined messages.

Messages and results are matched on the transaction id in their value; record keys are not trusted.
Either topic may be arbitrarily skewed towards a single transaction.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions import clock
from txrisk.operators.events import with_transaction_id
from txrisk.operators.running import with_running_totals
from txrisk.skew import join_by_key
from txrisk.sources.workspace import materialize

_TRANSACTION_KEY = ["transaction_id"]


def reconcile(
    messages: DataFrame, results: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return messages with zero or multiple outcomes, and outcomes with no matching message.

    A result does not identify which delivery of its transaction it belongs to. Results are
    allocated one per message, non-quarantined messages first and then in arrival order, with any
    surplus going to the last. `record_id` is the id of the message, result or quarantine entry.
    """
    quarantine_counts = quarantine.groupBy("message_id").agg(
        F.count("*").alias("n_quarantined")
    )
    sent = materialize(
        with_transaction_id(messages)
        .select("message_id", "arrived_at", *_TRANSACTION_KEY)
        .join(quarantine_counts, "message_id", "left")
        .fillna({"n_quarantined": 0})
    )
    published = materialize(
        with_transaction_id(results).select("result_id", *_TRANSACTION_KEY)
    )
    transaction_counts = materialize(
        sent.unionByName(published, allowMissingColumns=True)
        .dropna(subset=_TRANSACTION_KEY)
        .groupBy(_TRANSACTION_KEY)
        .agg(
            F.count("message_id").alias("n_sent"),
            F.count("result_id").alias("n_published"),
        )
    )

    n_outcomes = F.col("n_results") + F.col("n_quarantined")
    findings = [
        _with_result_counts(sent, transaction_counts)
        .filter(n_outcomes != 1)
        .select(
            F.when(n_outcomes == 0, "no_outcome")
            .otherwise("several_outcomes")
            .alias("finding"),
            F.col("message_id").alias("record_id"),
            *_TRANSACTION_KEY,
            "n_results",
            "n_quarantined",
        ),
        _filter_orphan_records(
            published,
            transaction_counts.filter("n_sent = 0"),
            "transaction_id",
            "result_id",
        ).selectExpr(
            "'stray_result' AS finding", "result_id AS record_id", *_TRANSACTION_KEY
        ),
        _filter_orphan_records(
            quarantine,
            quarantine_counts.join(sent, "message_id", "left_anti"),
            "message_id",
            "quarantine_id",
        ).selectExpr("'stray_quarantine' AS finding", "quarantine_id AS record_id"),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), findings)


def compute_lag_profile(messages: DataFrame, results: DataFrame) -> DataFrame:
    """Summarize latency from each transaction's first message to its first result, by arrival hour.

    The median and the 99th percentile are exact. `backlog` counts the transactions, from any hour,
    that were pending at the end of the hour and received a result later.
    """

    def get_first_timestamps(df: DataFrame, time_col: str) -> DataFrame:
        keyed = with_transaction_id(df).dropna(subset=_TRANSACTION_KEY)
        return keyed.groupBy(_TRANSACTION_KEY).agg(F.min(time_col).alias(time_col))

    # Clock skew can timestamp a result before its message. Treat that as zero latency.
    answered_at = F.when(
        F.col("published_at").isNotNull(), F.greatest("published_at", "arrived_at")
    )
    latencies = materialize(
        get_first_timestamps(messages, "arrived_at")
        .join(get_first_timestamps(results, "published_at"), _TRANSACTION_KEY, "left")
        .withColumn("wait", F.unix_micros(answered_at) - F.unix_micros("arrived_at"))
        .groupBy(
            clock.truncate_to_interval("arrived_at", clock.HOUR).alias("hour_start"),
            clock.truncate_to_interval(answered_at, clock.HOUR).alias("hour_answered"),
            F.expr("wait DIV 1000").alias("wait_ms"),
        )
        .agg(F.count("*").alias("n"))
    )
    n_unanswered = F.sum(F.when(F.col("wait_ms").isNull(), F.col("n")).otherwise(0))
    hourly_counts = latencies.groupBy("hour_start").agg(
        F.sum("n").alias("n_transactions"), n_unanswered.alias("n_unanswered")
    )
    completed = latencies.dropna(subset="wait_ms")
    return hourly_counts.join(
        _compute_latency_percentiles(completed), "hour_start", "left"
    ).join(
        _compute_hourly_backlog(completed, hourly_counts.select("hour_start")),
        "hour_start",
    )


def _with_result_counts(sent: DataFrame, transaction_counts: DataFrame) -> DataFrame:
    """Add `n_results`, sorting a transaction's messages only if its results are allocated unevenly."""
    joined = materialize(
        join_by_key(sent, transaction_counts, _TRANSACTION_KEY, "left", ["message_id"])
    )
    is_uniform = F.expr("n_sent IS NULL OR n_sent = 1 OR n_published IN (0, n_sent)")
    uniform_count = F.expr("coalesce(n_published DIV n_sent, 0)")
    order_by = [F.col("n_quarantined") > 0, "arrived_at", "message_id"]
    non_uniform = joined.filter(~is_uniform).withColumn("one", F.lit(1))
    remaining = F.greatest(F.col("n_published") - F.col("running_one") + 1, F.lit(0))
    allocated_count = F.when(F.expr("running_one = n_sent"), remaining).otherwise(
        F.least(remaining, F.lit(1))
    )
    allocated = with_running_totals(
        non_uniform, _TRANSACTION_KEY, order_by, ["one"]
    ).select(*sent.columns, allocated_count)
    return (
        joined.filter(is_uniform)
        .select(*sent.columns, uniform_count.alias("n_results"))
        .union(allocated)
    )


def _filter_orphan_records(
    df: DataFrame, unmatched_keys: DataFrame, join_key: str, id_col: str
) -> DataFrame:
    """Return the rows whose `join_key` is null or appears in `unmatched_keys`."""
    orphans = join_by_key(
        df,
        materialize(unmatched_keys.select(join_key)),
        [join_key],
        "left_semi",
        [id_col],
    )
    return orphans.unionByName(df.filter(F.col(join_key).isNull()))


def _compute_latency_percentiles(completed: DataFrame) -> DataFrame:
    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.expr(f"100 * running_n >= {percent} * total_n"), F.col("wait_ms"))
        )

    ranked = with_running_totals(
        completed, ["hour_start"], ["wait_ms", "hour_answered"], ["n"]
    )
    return ranked.groupBy("hour_start").agg(
        percentile(50).alias("median_wait_ms"),
        percentile(99).alias("p99_wait_ms"),
        F.max("wait_ms").alias("max_wait_ms"),
    )


def _compute_hourly_backlog(completed: DataFrame, hours: DataFrame) -> DataFrame:
    """Compute the backlog at the end of each hour as cumulative arrivals minus completions."""
    deltas = (
        completed.select("hour_start", "n")
        .union(completed.select("hour_answered", -F.col("n")))
        .union(hours.withColumn("n", F.lit(0)))
    )
    hourly_deltas = deltas.groupBy("hour_start").agg(F.sum("n").alias("n"))
    backlog = with_running_totals(hourly_deltas, [], ["hour_start"], ["n"])
    return backlog.select("hour_start", F.col("running_n").alias("backlog"))
