"""Profile the transaction table: time range, data quality, and customer and terminal activity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import clock
from txrisk.functions.numbers import all_true_names, percent, sum_if
from txrisk.schemas import TRANSACTION_COLUMNS
from txrisk.settings import FEATURE_WINDOWS
from txrisk.sources.literals import create_small_dataframe
from txrisk.sources.workspace import materialize

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14


def compute_time_range(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and the time range covered."""
    return df.agg(
        F.count("*").alias("n_rows"),
        clock.format_utc(F.min("tx_datetime")).alias("min_date"),
        clock.format_utc(F.max("tx_datetime")).alias("max_date"),
        F.min("tx_time_days").alias("min_time_days"),
        F.max("tx_time_days").alias("max_time_days"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null, NaN, non-positive and exact distinct counts for each transaction column."""
    # Unpivot into separate integer and double columns so that large ids do not lose precision.
    value_exprs = {name: (name, "double(NULL)") for name in TRANSACTION_COLUMNS}
    value_exprs["tx_datetime"] = ("unix_micros(tx_datetime)", "double(NULL)")
    value_exprs["tx_amount"] = ("bigint(NULL)", "tx_amount")
    value_structs = ", ".join(
        f"struct({col_index} AS place, {int_expr} AS i, {double_expr} AS d)"
        for col_index, (int_expr, double_expr) in enumerate(value_exprs.values())
    )
    value_counts = (
        df.selectExpr(f"inline(array({value_structs}))")
        .groupBy("place", "i", "d")
        .count()
    )

    value = F.coalesce("d", "i")
    is_timestamp = F.col("place") == TRANSACTION_COLUMNS.index("tx_datetime")
    profile = value_counts.groupBy("place").agg(
        F.sum("count").alias("n_rows"),
        sum_if(value.isNull(), "count").alias("n_null"),
        sum_if(F.isnan(value), "count").alias("n_nan"),
        sum_if((value <= 0) & ~is_timestamp, "count").alias("n_not_positive"),
        F.count_if(value.isNotNull() & ~F.isnan(value)).alias("n_distinct"),
    )
    schema = "place int, column_name string"
    column_names = create_small_dataframe(
        df.sparkSession, enumerate(TRANSACTION_COLUMNS), schema
    )
    return column_names.join(profile, "place", "left").fillna(0).drop("place")


def daily_fraud_summary(clean_df: DataFrame) -> DataFrame:
    """Summarize payments, amounts, customers and terminals by date, label and fraud scenario."""
    summary = clean_df.groupBy(_tx_date(), "tx_fraud", "tx_fraud_scenario").agg(
        F.count("*").alias("n_tx"),
        F.sum("tx_amount").alias("total_amount"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("terminal_id").alias("n_terminals"),
    )
    daily_total = F.sum("n_tx").over(Window.partitionBy("tx_date"))
    return summary.withColumn("pct_of_day", percent("n_tx", daily_total))


def rank_riskiest_terminals(
    clean_df: DataFrame,
    top_n: int = 10,
    window_days: int = 7,
    delay_days: int = FEATURE_WINDOWS.label_delay_days,
) -> DataFrame:
    """Return the `top_n` terminals by known fraud rate as of each date with payments.

    The rate covers the `window_days` full days preceding the label delay period.
    """
    count_exprs = [F.count("*").alias("n_tx"), F.sum("tx_fraud").alias("n_frauds")]
    daily_counts = materialize(
        clean_df.groupBy("terminal_id", _tx_date()).agg(*count_exprs)
    )
    day_offset = F.explode(
        F.sequence(F.lit(delay_days + 1), F.lit(delay_days + window_days))
    )
    fraud_rates = (
        daily_counts.repartition("terminal_id")
        .withColumn("ahead", day_offset)
        .groupBy("terminal_id", F.date_add("tx_date", "ahead").alias("tx_date"))
        .agg(F.sum("n_tx").alias("n_tx"), F.sum("n_frauds").alias("n_frauds"))
        .filter("n_frauds > 0")
        .withColumn("risk", F.col("n_frauds") / F.col("n_tx"))
    )
    # The rank filter is pushed down, so each task keeps only its local top N before the shuffle.
    rank_window = Window.partitionBy("tx_date").orderBy(
        F.desc("risk"), F.desc("n_tx"), "terminal_id"
    )
    return (
        fraud_rates.withColumn("risk_rank", F.row_number().over(rank_window))
        .filter(F.col("risk_rank") <= top_n)
        .join(daily_counts.select("tx_date").distinct(), "tx_date", "left_semi")
        .select("tx_date", "risk_rank", "terminal_id", "n_tx", "n_frauds", "risk")
    )


def estimate_amount_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the positive, finite amounts for each date and label."""
    probabilities = [pct / 100 for pct in percentiles]
    return (
        df.dropna(subset=["tx_datetime", "tx_fraud"])
        .filter("tx_amount > 0 AND abs(tx_amount) < double('inf')")
        .groupBy(_tx_date(), "tx_fraud")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("tx_amount", probabilities, _QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select("*", F.posexplode("amounts").alias("place", "approx_amount"))
        .withColumn("quantile_pct", F.get(F.lit(list(percentiles)), "place"))
        .select("tx_date", "tx_fraud", "quantile_pct", "n_rows", "approx_amount")
    )


def estimate_active_counts(
    df: DataFrame, window_days: Sequence[int] = FEATURE_WINDOWS.days
) -> DataFrame:
    """Estimate distinct terminals and known customers in the trailing windows ending on each date.

    The table is aggregated to two HyperLogLog sketches per date, which are merged for each window.
    """
    known_customer = F.when(F.col("customer_id") > 0, F.col("customer_id"))
    daily_sketches = (
        df.dropna(subset="tx_datetime")
        .groupBy(_tx_date())
        .agg(
            F.hll_sketch_agg(known_customer, _SKETCH_BITS).alias("customers"),
            F.hll_sketch_agg("terminal_id", _SKETCH_BITS).alias("terminals"),
        )
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("customers", "terminals")
    ]
    return (
        daily_sketches.withColumn("window_days", F.explode(F.lit(list(window_days))))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)))
        .groupBy(F.date_add("tx_date", "ahead").alias("tx_date"), "window_days")
        .agg((F.min("ahead") == 0).alias("has_rows"), *estimates)
        .filter("has_rows")
        .drop("has_rows")
    )


def find_hot_terminals(df: DataFrame, min_pct: float = 1) -> DataFrame:
    """Return the terminals with at least `min_pct` percent of all payments, or of all frauds.

    Map-side aggregation leaves one count per terminal in each task, which is small enough to
    shuffle, so the counts in `approx_rows` are exact.
    """
    traffic_kinds = all_true_names(
        {"all": F.lit(True), "fraud": F.col("tx_fraud") == 1}
    )
    counts = (
        df.dropna(subset="terminal_id")
        .withColumn("traffic_kind", F.explode(traffic_kinds))
        .groupBy("traffic_kind", "terminal_id")
        .agg(F.count("*").alias("approx_rows"))
    )
    totals_by_kind = counts.groupBy("traffic_kind").agg(
        F.sum("approx_rows").alias("n_total")
    )
    with_total = counts.join(F.broadcast(totals_by_kind), "traffic_kind")
    return with_total.filter(F.col("approx_rows") * 100 >= F.col("n_total") * min_pct)


def _tx_date() -> Column:
    return clock.utc_date("tx_datetime").alias("tx_date")
