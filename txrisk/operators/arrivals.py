"""Incremental processing of new, late and corrected transactions against the stored history."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import DAY
from txrisk.functions.numbers import differs_beyond, percent
from txrisk.operators import cleaning, features
from txrisk.schemas import TRANSACTION_COLUMNS
from txrisk.settings import FEATURE_WINDOWS, FeatureWindows
from txrisk.skew import FILTER_WORDS, anti_join_parts, semi_join
from txrisk.sources.workspace import materialize

ARRIVAL_ORDER = ("arrived_at", "arrival_id")

# Relative tolerance for means. Smaller differences are floating-point noise from summation order.
_MEAN_TOLERANCE = 1e-9


def get_latest_valid_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the latest valid arrival per transaction. Invalid arrivals never act as deletes."""
    latest_row = F.max(F.struct(*ARRIVAL_ORDER, *cleaning.NON_KEY_COLUMNS)).alias("row")
    latest_df = (
        cleaning.filter_valid(arrivals).groupBy("transaction_id").agg(latest_row)
    )
    return latest_df.select("transaction_id", "row.*").select(*TRANSACTION_COLUMNS)


def detect_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `incoming` rows that are new or differ from the stored row with the same id.

    `before` holds the stored row, and `change_kind` is 'inserted' or 'updated'.
    """
    incoming = materialize(incoming)
    # An outer join cannot broadcast its outer side. Semi-join first to avoid shuffling all of `stored`.
    matched = semi_join(stored, incoming.select("transaction_id"), "transaction_id")
    before = matched.select("transaction_id", F.struct(*stored.columns).alias("before"))
    change_kind = F.when(F.col("before").isNull(), "inserted").otherwise("updated")
    joined = incoming.join(before, "transaction_id", "left")
    return joined.filter(_any_differs(incoming.columns)).withColumn(
        "change_kind", change_kind
    )


def compute_feature_upserts(
    stored: DataFrame, arrivals: DataFrame, windows: FeatureWindows = FEATURE_WINDOWS
) -> DataFrame:
    """Return the upserts that make the feature table `stored` match a full rebuild with `arrivals`.

    A changed transaction also affects the features of later payments for its customer and
    terminal, under both its old and new keys and timestamp. Only those customers and terminals
    are recomputed, and only over the affected time range.

    `change_kind` is 'inserted', 'updated' if the timestamp, the label or a feature changed, or
    'restated' if only columns that the model does not use changed.
    """
    incoming = features.with_ts(get_latest_valid_arrivals(arrivals)).drop("tx_datetime")
    derived_cols = [*windows.customer_columns, *windows.terminal_columns]
    stored = stored.select(*incoming.columns, *derived_cols)
    changed = materialize(detect_changes(stored, incoming))

    feature_specs = {
        "customer_id": (
            features.with_customer_features,
            "tx_amount",
            windows.customer_columns,
        ),
        "terminal_id": (
            features.with_terminal_features,
            "tx_fraud",
            windows.terminal_columns,
        ),
    }
    flagged = _flag_affected_rows(
        _merge_changes(stored, changed, derived_cols), changed, windows
    )
    affected = flagged.filter(" OR ".join(f"stale_by_{key}" for key in feature_specs))
    # Shuffle only the columns that the windows read. Full rows are shuffled once, and only if stale.
    flags = [
        f"{flag}_by_{key}" for flag in ("needed", "stale") for key in feature_specs
    ]
    projected = flagged.select(
        "transaction_id", *feature_specs, "ts", "tx_amount", "tx_fraud", *flags
    )
    window_inputs = materialize(
        projected.filter(" OR ".join(f"needed_by_{key}" for key in feature_specs))
    )
    for key, (with_features, value_col, feature_cols) in feature_specs.items():
        stale_col = f"stale_by_{key}"
        key_inputs = window_inputs.filter(f"needed_by_{key}").select(
            "transaction_id", key, "ts", value_col, stale_col
        )
        recomputed = (
            with_features(key_inputs, windows)
            .filter(stale_col)
            .select("transaction_id", *feature_cols)
        )
        affected = affected.join(recomputed, "transaction_id", "left").withColumns(
            {
                name: F.expr(f"IF({stale_col}, {name}, before.{name})")
                for name in feature_cols
            }
        )
    # Drop unchanged rows with explode: a filter would be pushed down into the feature expressions
    # and grow too large for codegen.
    change_kind = F.explode(_change_kind_array(derived_cols)).alias("change_kind")
    return features.with_calendar(affected.select(*stored.columns, change_kind))


def compute_label_delays(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the distribution of whole days between a payment and its first label correction."""
    first_arrival = F.min(F.struct(*ARRIVAL_ORDER, "tx_fraud")).alias("arrival")
    by_label = (
        cleaning.filter_valid(arrivals)
        .groupBy("transaction_id", "tx_fraud")
        .agg(first_arrival)
    )
    corrections = (
        history.join(by_label.drop("tx_fraud"), "transaction_id")
        .filter("arrival.tx_fraud != tx_fraud")
        .groupBy("transaction_id", "tx_datetime")
        .agg(F.min("arrival").alias("arrival"))
    )
    delay = F.unix_micros("arrival.arrived_at") - F.unix_micros("tx_datetime")
    by_delay = corrections.groupBy(
        F.floor(delay / (DAY * 10**6)).alias("delay_days")
    ).agg(
        F.count("*").alias("n_corrections"),
        F.count_if(F.col("arrival.tx_fraud") == 1).alias("n_to_fraud"),
    )
    # Unpartitioned windows are safe here: only one row per day of delay remains.
    running_total = F.sum("n_corrections").over(Window.orderBy("delay_days"))
    total = F.sum("n_corrections").over(Window.partitionBy())
    return by_delay.withColumn("cumulative_pct", percent(running_total, total))


def _merge_changes(
    stored: DataFrame, changed: DataFrame, derived_cols: list[str]
) -> DataFrame:
    """Merge `changed` into `stored`, adding `own_change` and the previous features as `before`."""
    base_cols = [name for name in stored.columns if name not in derived_cols]
    own_change = (
        F.when(F.col("before").isNull(), "inserted")
        .when(_any_differs(["ts", "tx_amount", "tx_fraud"]), "updated")
        .otherwise("restated")
    )
    before = F.struct(*[f"before.{name}" for name in derived_cols])
    upserts = changed.select(
        *base_cols, before.alias("before"), own_change.alias("own_change")
    )
    updated_ids = changed.filter("change_kind = 'updated'").select("transaction_id")
    unmatched = reduce(
        DataFrame.unionByName, anti_join_parts(stored, updated_ids, "transaction_id")
    )
    unchanged = unmatched.select(*base_cols, F.struct(*derived_cols).alias("before"))
    return upserts.unionByName(unchanged, allowMissingColumns=True)


def _flag_affected_rows(
    rows: DataFrame, changed: DataFrame, windows: FeatureWindows
) -> DataFrame:
    """Flag rows affected by `changed` as `stale_by_<key>`, and their inputs as `needed_by_<key>`.

    Keys are hashed into a bounded number of buckets so that their time ranges can be broadcast.
    Colliding keys share a time range, which only causes extra rows to be recomputed.
    """
    key_ts_cols = [*windows.reach_seconds, "ts"]
    changed_keys = changed.select(*key_ts_cols).union(
        changed.select(*[f"before.{name}" for name in key_ts_cols])
    )
    ts_seconds = F.unix_seconds("ts")
    columns = rows.columns
    flags = []
    for key, lookback in windows.reach_seconds.items():
        start_col = f"first_of_{key}"
        end_col = f"last_of_{key}"
        bucket_col = f"slot_of_{key}"
        bucket = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS))
        bounds = F.min(ts_seconds).alias(start_col), F.max(ts_seconds).alias(end_col)
        time_ranges = materialize(
            changed_keys.groupBy(bucket.alias(bucket_col)).agg(*bounds)
        )
        rows = rows.join(F.broadcast(time_ranges), bucket == F.col(bucket_col), "left")
        flags += [
            ts_seconds.between(
                F.col(start_col) - lookback, F.col(end_col) + lookback
            ).alias(f"needed_by_{key}"),
            ts_seconds.between(F.col(start_col), F.col(end_col) + lookback).alias(
                f"stale_by_{key}"
            ),
        ]
    return rows.select(*columns, *flags)


def _change_kind_array(derived_cols: list[str]) -> Column:
    """Return the change kind as a one-element array, or null if row and features are unchanged."""
    count_cols = derived_cols[0::2]
    mean_cols = derived_cols[1::2]
    means_changed = [
        differs_beyond(F.col(c), F.col(f"before.{c}"), _MEAN_TOLERANCE)
        for c in mean_cols
    ]
    features_changed = reduce(or_, means_changed, _any_differs(count_cols))
    own_change = F.col("own_change")
    updated = F.when(
        features_changed & ~own_change.eqNullSafe("inserted"), F.lit(["updated"])
    )
    return updated.when(own_change.isNotNull(), F.array(own_change))


def _any_differs(columns: list[str]) -> Column:
    return F.expr(
        " OR ".join(f"{name} IS DISTINCT FROM before.{name}" for name in columns)
    )
