"""Fraud model evaluation metrics, aggregated over rows labelled 0 or 1 in `tx_fraud`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.functions.numbers import percent

DECISION_COUNTS = ("n_rows", "n_frauds", "true_positives", "false_positives")


def is_fraud() -> Column:
    return F.col("tx_fraud") == 1


def is_labelled() -> Column:
    return F.col("tx_fraud").isin(0, 1)


def class_counts() -> list[Column]:
    return [
        F.count_if(is_fraud()).alias("frauds"),
        F.count_if(~is_fraud()).alias("genuine"),
    ]


def decision_counts(is_flagged: Column) -> list[Column]:
    """Return the `DECISION_COUNTS` aggregates used to compute recall, precision and ROC AUC."""
    return [
        F.count("*").alias("n_rows"),
        F.count_if(is_fraud()).alias("n_frauds"),
        F.count_if(is_flagged & is_fraud()).alias("true_positives"),
        F.count_if(is_flagged & ~is_fraud()).alias("false_positives"),
    ]


def recall_pct() -> Column:
    """Return recall as a percentage, or null if there are no fraud rows."""
    return percent("true_positives", "n_frauds").alias("recall_pct")


def precision_pct() -> Column:
    """Return precision as a percentage, or null if no rows are flagged."""
    predicted_positives = F.col("true_positives") + F.col("false_positives")
    return percent("true_positives", predicted_positives).alias("precision_pct")


def roc() -> Column:
    """Return ROC AUC for binary predictions (one operating point), or null if a class is absent."""
    true_positive_rate = F.try_divide("true_positives", "n_frauds")
    false_positive_rate = F.try_divide(
        "false_positives", F.col("n_rows") - F.col("n_frauds")
    )
    return ((1 + true_positive_rate - false_positive_rate) / 2).alias("roc")


def probability(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def log_loss(margin: Column) -> Column:
    """Return per-row log loss (natural log) in a form that is numerically stable for large margins."""
    wrong_class_margin = F.when(is_fraud(), -margin).otherwise(margin)
    return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
