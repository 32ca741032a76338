"""Point-in-time feature lookups for transactions that are not in the stored history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions import clock
from txrisk.operators import features
from txrisk.operators.arrivals import ARRIVAL_ORDER
from txrisk.operators.running import with_running_totals
from txrisk.operators.trailing import look_up_hourly_totals, with_trailing_totals
from txrisk.settings import FEATURE_WINDOWS, FeatureWindows
from txrisk.skew import join_by_key
from txrisk.sources.workspace import materialize

# Value columns of customer and terminal fact rows, in addition to the key and `ts`.
_SPENDING = ("transaction_id", "tx_amount")
_HOURLY = ("n", "sum")


def features_from_history(
    arrivals_df: DataFrame,
    history_df: DataFrame,
    windows: FeatureWindows = FEATURE_WINDOWS,
) -> DataFrame:
    """Compute point-in-time features for each arrival from a materialized `history_df`.

    Arrivals with a null timestamp, customer or terminal are dropped. Arrivals do not contribute
    to the aggregates, so duplicates and corrections among them do not affect feature values.
    """
    lookup_cols = ["ts", "customer_id", "terminal_id"]
    queries_df = (
        features.with_ts(arrivals_df)
        .select("arrival_id", *lookup_cols)
        .dropna(subset=lookup_cols)
    )
    history_df = features.with_ts(history_df)

    payments_df = _prune_history(
        history_df, queries_df, "customer_id", _SPENDING, windows
    )
    customer_df = _compute_customer_totals(
        queries_df, payments_df, ["customer_id"], windows
    )
    customer_df = customer_df.select(
        "arrival_id", "ts", *features.customer_features(windows)
    )
    hourly_df = _prune_history(
        terminal_hours(history_df), queries_df, "terminal_id", _HOURLY, windows
    )
    terminal_df = _compute_terminal_totals(
        queries_df, hourly_df, ["terminal_id"], windows
    )
    terminal_df = terminal_df.select("arrival_id", *features.terminal_features(windows))
    return customer_df.join(terminal_df, "arrival_id")


def terminal_hours(df: DataFrame) -> DataFrame:
    """Aggregate the transaction count `n` and fraud count `sum` per terminal and hour `ts`."""
    grouped = df.groupBy(
        "terminal_id", clock.truncate_to_interval("ts", clock.HOUR).alias("ts")
    )
    return grouped.agg(F.count("*").alias("n"), F.sum("tx_fraud").alias("sum"))


def features_on_arrival(
    arrivals_df: DataFrame,
    history_df: DataFrame,
    hourly_df: DataFrame | None = None,
    windows: FeatureWindows = FEATURE_WINDOWS,
) -> DataFrame:
    """Add features to each arrival based on `history_df`, earlier arrivals and the arrival itself.

    `arrivals_df` must be materialized. A later arrival never affects an earlier one, even if its
    event time is earlier. Pass `hourly_df` to reuse the history's precomputed `terminal_hours`.
    """
    arrivals_df = features.with_time_flags(features.with_ts(arrivals_df))
    history_df = features.with_ts(history_df)
    sum_exprs = [
        F.expr(f"sum({m}_{w}) AS {m}_{w}") for m in ("n", "sum") for w in windows.days
    ]

    queries_df, facts_df = _build_point_in_time_inputs(
        arrivals_df, history_df, "customer_id", _SPENDING, windows
    )
    current_tx_exprs = [
        sql for w in windows.days for sql in (f"1 AS n_{w}", f"tx_amount AS sum_{w}")
    ]
    current_tx_df = arrivals_df.selectExpr("arrival_id", *current_tx_exprs)
    customer_df = (
        _compute_customer_totals(
            queries_df, facts_df, ["customer_id", "_split"], windows
        )
        .select(current_tx_df.columns)
        .union(current_tx_df)
        .groupBy("arrival_id")
        .agg(*sum_exprs)
        .select("arrival_id", *features.customer_features(windows))
    )

    hourly_df = terminal_hours(history_df) if hourly_df is None else hourly_df
    arrival_counts_df = arrivals_df.withColumns(
        {"n": F.lit(1), "sum": F.col("tx_fraud")}
    )
    queries_df, facts_df = _build_point_in_time_inputs(
        arrival_counts_df, hourly_df, "terminal_id", _HOURLY, windows
    )
    terminal_df = (
        _compute_terminal_totals(
            queries_df, facts_df, ["terminal_id", "_split"], windows
        )
        .groupBy("arrival_id")
        .agg(*sum_exprs)
        .select("arrival_id", *features.terminal_features(windows))
    )
    return arrivals_df.join(customer_df, "arrival_id").join(terminal_df, "arrival_id")


def _compute_customer_totals(
    queries_df: DataFrame, facts_df: DataFrame, keys: list[str], windows: FeatureWindows
) -> DataFrame:
    """Compute each query's trailing totals by unioning it with the facts as a null-amount row."""
    query_rows_df = queries_df.select(*keys, "ts", F.col("arrival_id").alias("_id"))
    fact_rows_df = facts_df.select(
        *keys, "ts", F.col("transaction_id").alias("_id"), "tx_amount"
    )
    timeline_df = materialize(
        fact_rows_df.unionByName(query_rows_df, allowMissingColumns=True)
    )
    totals_df = with_trailing_totals(
        timeline_df, keys, "tx_amount", windows.days, row_id="_id"
    )
    return totals_df.filter("tx_amount IS NULL").withColumnRenamed("_id", "arrival_id")


def _compute_terminal_totals(
    queries_df: DataFrame, facts_df: DataFrame, keys: list[str], windows: FeatureWindows
) -> DataFrame:
    return look_up_hourly_totals(
        queries_df, facts_df, keys, windows.terminal_hours, "arrival_id"
    )


def _prune_history(
    history_df: DataFrame,
    queries_df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    windows: FeatureWindows,
) -> DataFrame:
    """Filter `history_df` to the keys in `queries_df` and each key's lookback range.

    This keeps the shuffle size proportional to the queries rather than the full history.
    """
    earliest = clock.add_seconds(F.min("ts"), -windows.reach_seconds[key]).alias(
        "earliest"
    )
    bounds_df = materialize(
        queries_df.groupBy(key).agg(earliest, F.max("ts").alias("latest"))
    )
    columns = [key, "ts", *value_cols]
    matched_df = join_by_key(
        history_df.select(columns), bounds_df, [key], spread_by=columns
    )
    return matched_df.filter("ts BETWEEN earliest AND latest").select(columns)


def _build_point_in_time_inputs(
    arrivals_df: DataFrame,
    history_df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    windows: FeatureWindows,
) -> tuple[DataFrame, DataFrame]:
    """Build queries and facts by (`key`, `_split`) so an arrival matches each earlier row once.

    A window supports only one ordering, which is used for event time. Arrival order is enforced
    by divide and conquer: each key's arrivals are numbered from 0, and each aligned block of 2,
    4, 8, ... positions is split at its midpoint. Within a split, the first half are facts and the
    second half are queries. Exactly one split separates any two arrivals, and split 0 separates
    the history from all arrivals. A key with n arrivals therefore produces O(n log n) rows,
    compared with O(n^2) for a self-join.
    """
    unit_counts_df = arrivals_df.select(
        key, *ARRIVAL_ORDER, "ts", *value_cols, F.lit(1).alias("one")
    )
    midpoints_sql = """transform(
        sequence(0, length(bin(total_one)) - 1),
        level -> shiftleft(shiftright(running_one - 1, level) | 1, level))"""
    splits_df = (
        materialize(with_running_totals(unit_counts_df, [key], ARRIVAL_ORDER, ["one"]))
        .withColumn("_split", F.explode(F.array_prepend(F.expr(midpoints_sql), 0)))
        .filter("_split < total_one")
    )
    history_facts_df = _prune_history(
        history_df, arrivals_df, key, value_cols, windows
    ).withColumn("_split", F.lit(0))
    facts_df = (
        splits_df.filter("running_one <= _split")
        .select(history_facts_df.columns)
        .union(history_facts_df)
    )
    return (
        splits_df.filter("running_one > _split").select(
            key, "_split", "ts", "arrival_id"
        ),
        facts_df,
    )
