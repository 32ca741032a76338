"""Alert ranking and explanations for fraud investigators."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions import clock, metrics
from txrisk.model import LinearModel, Model
from txrisk.operators.scoring import filter_scorable
from txrisk.schemas import FEATURES


def rank_suspicious_customers(
    df: DataFrame, model: Model, top_k: int = 20
) -> DataFrame:
    """Return the `top_k` most suspicious customers per date, with the precision at each rank."""
    customers = (
        model.with_margin(filter_scorable(df), "margin")
        .groupBy(clock.utc_date("ts").alias("tx_date"), "customer_id")
        .agg(
            F.max("margin").alias("top_margin"),
            (F.count_if(metrics.is_fraud()) > 0).cast("int").alias("had_fraud"),
        )
    )
    # Filtering on the rank lets each task keep only its local top k before the shuffle.
    rank_window = Window.partitionBy("tx_date").orderBy(
        F.desc("top_margin"), "customer_id"
    )
    ranked = customers.withColumn("alert_rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("alert_rank") <= top_k).select(
        "tx_date",
        "alert_rank",
        "customer_id",
        "top_margin",
        "had_fraud",
        F.avg("had_fraud").over(rank_window).alias("precision_at_rank"),
    )


def explain_alerts(df: DataFrame, model: LinearModel, top_k: int = 3) -> DataFrame:
    """Return each flagged row's `top_k` feature contributions, relative to the feature means."""
    scorable = filter_scorable(df)
    values = F.expr(f"array({', '.join(f'double({name})' for name in FEATURES)})")
    means = scorable.agg(
        F.expr(f"array({', '.join(f'avg({name})' for name in FEATURES)})")
    )
    # Sort ascending by negated contribution so that ties go to the earlier feature.
    contributions_sql = ", ".join(
        f"struct({-weight!r}D * ({name} - means[{index}]) AS negated, {index} AS place)"
        for index, (name, weight) in enumerate(zip(FEATURES, model.weights))
    )
    top_contributions = F.slice(
        F.sort_array(F.expr(f"array({contributions_sql})")), 1, top_k
    )
    return (
        scorable.filter(model.margin() > 0)
        .withColumns({"means": means.scalar(), "values": values})
        .select(
            "transaction_id",
            "values",
            F.posexplode(top_contributions).alias("rank", "part"),
        )
        .select(
            "transaction_id",
            (F.col("rank") + 1).alias("reason_rank"),
            F.get(F.lit(list(FEATURES)), "part.place").alias("feature_name"),
            F.get("values", "part.place").alias("feature_value"),
            (-F.col("part.negated")).alias("contribution"),
        )
    )
