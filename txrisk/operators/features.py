"""Feature engineering: calendar flags, customer spending and delayed terminal risk.

Customer features are the transaction count and mean amount over a trailing W-day window, up to
and including the current transaction's second. Terminal features are the transaction count and
fraud rate over an hour-aligned W-day window, offset by the label delay. The offset prevents
label leakage: features only use labels that were available at transaction time.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions import clock
from txrisk.operators.trailing import Outline, with_hourly_totals, with_trailing_totals
from txrisk.settings import FEATURE_WINDOWS, FeatureWindows


def with_ts(rows: DataFrame) -> DataFrame:
    """Add `ts`, the transaction time truncated to seconds, on which all features are based."""
    return rows.withColumn("ts", clock.truncate_to_second("tx_datetime"))


def with_time_flags(rows: DataFrame) -> DataFrame:
    """Add weekend and night flags derived from `ts`."""
    flags = {"is_weekend": clock.is_weekend("ts"), "is_night": clock.is_night("ts")}
    return rows.withColumns(flags)


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add calendar fields and flags, and replace `tx_datetime` with `ts` as a UTC string."""
    date = clock.utc_date("ts")
    fields = {
        "tx_datetime": clock.format_utc("ts"),
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
    }
    return with_time_flags(rows.withColumns(fields))


def customer_features(windows: FeatureWindows) -> list[Column]:
    """Build customer feature columns from each window's count `n_W` and amount sum `sum_W`."""
    exprs = [
        sql for w in windows.days for sql in (f"n_{w}", f"try_divide(sum_{w}, n_{w})")
    ]
    return [
        F.expr(f"{sql} AS {name}") for sql, name in zip(exprs, windows.customer_columns)
    ]


def terminal_features(windows: FeatureWindows) -> list[Column]:
    """Build terminal feature columns from each window's count `n_W` and fraud count `sum_W`."""
    exprs = [
        sql
        for w in windows.days
        for sql in (f"n_{w}", f"IF(n_{w} > 0, sum_{w} / n_{w}, 0D)")
    ]
    return [
        F.expr(f"{sql} AS {name}") for sql, name in zip(exprs, windows.terminal_columns)
    ]


def with_customer_features(
    rows: DataFrame, windows: FeatureWindows = FEATURE_WINDOWS
) -> DataFrame:
    """Add customer features to a materialized DataFrame with a `ts` column."""
    totals_df = with_trailing_totals(rows, ["customer_id"], "tx_amount", windows.days)
    return totals_df.select(*rows.columns, *customer_features(windows))


def with_terminal_features(
    rows: DataFrame, windows: FeatureWindows = FEATURE_WINDOWS
) -> DataFrame:
    """Add terminal features to a materialized DataFrame with a `ts` column."""
    totals_df = with_hourly_totals(
        rows, rows, ["terminal_id"], "tx_fraud", windows.terminal_hours
    )
    return totals_df.select(*rows.columns, *terminal_features(windows))


def with_history_features(
    rows: DataFrame, windows: FeatureWindows = FEATURE_WINDOWS
) -> DataFrame:
    """Add customer and terminal features to a materialized DataFrame with a `ts` column."""
    customer_keys = ["customer_id"]
    terminal_keys = ["terminal_id"]
    hour_ranges = windows.terminal_hours
    profile = Outline.of(rows, customer_keys, "tx_amount", terminal_keys)
    # Compute terminal features first: they are mostly small numbers and cheaper to shuffle.
    totals_df = with_hourly_totals(
        rows, rows, terminal_keys, "tx_fraud", hour_ranges, profile.busy_others
    )
    terminal_risk_df = totals_df.select(*rows.columns, *terminal_features(windows))
    totals_df = with_trailing_totals(
        terminal_risk_df,
        customer_keys,
        "tx_amount",
        windows.days,
        outline=profile,
        stored=rows,
    )
    return totals_df.select(
        *rows.columns, *customer_features(windows), *windows.terminal_columns
    )


def build_feature_table(
    clean_df: DataFrame, windows: FeatureWindows = FEATURE_WINDOWS
) -> DataFrame:
    """Add all features to a materialized DataFrame of cleaned transactions."""
    # Add calendar columns last to keep them out of the window shuffles.
    df = with_calendar(with_history_features(with_ts(clean_df), windows))
    history_cols = [*windows.customer_columns, *windows.terminal_columns]
    return df.select(
        *[name for name in df.columns if name not in history_cols], *history_cols
    )


def terminal_delay_counts(
    rows: DataFrame, windows: FeatureWindows = FEATURE_WINDOWS
) -> DataFrame:
    """Compute each row's terminal counts over the label delay and over the delay plus each window.

    These expose the inputs to the risk features, which derive from differences of these counts.
    """
    delay = 24 * windows.label_delay_days
    hour_ranges = {
        "delay": (0, delay),
        **{f"delay_{w}": (0, delay + 24 * w) for w in windows.days},
    }
    count_cols = [
        F.col(f"{source_prefix}_{range_name}").alias(f"{output_prefix}_{range_name}")
        for range_name in hour_ranges
        for source_prefix, output_prefix in (("n", "nb_tx"), ("sum", "nb_fraud"))
    ]
    totals_df = with_hourly_totals(rows, rows, ["terminal_id"], "tx_fraud", hour_ranges)
    hour_bucket = clock.epoch_hour("ts").alias("hour_bucket")
    return totals_df.select("transaction_id", "terminal_id", hour_bucket, *count_cols)


def customer_snapshot(
    rows: DataFrame, as_of: datetime, windows: FeatureWindows = FEATURE_WINDOWS
) -> DataFrame:
    """Compute features and `last_ts` at `as_of` for each customer with a transaction by then."""
    aggregates = []
    for w in windows.days:
        amount = F.when(F.col("ts") >= as_of - timedelta(days=w), F.col("tx_amount"))
        aggregates += [F.count(amount).alias(f"n_{w}"), F.sum(amount).alias(f"sum_{w}")]
    return (
        rows.filter(F.col("ts") <= as_of)
        .groupBy("customer_id")
        .agg(F.max("ts").alias("last_ts"), *aggregates)
        .select("customer_id", "last_ts", *customer_features(windows))
    )
