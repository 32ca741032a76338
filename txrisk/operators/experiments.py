"""Model comparison experiments. Models are trained concurrently and evaluated in a single scan."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import metrics
from txrisk.operators.scoring import compute_margins_by_version, filter_labeled_scorable
from txrisk.operators.training import LogisticFit, TrainingSet, fit_logistic
from txrisk.schemas import FEATURES
from txrisk.settings import FEATURE_WINDOWS, utc
from txrisk.sources.literals import create_small_dataframe

PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)

_BASE_FEATURES = ("tx_amount", "is_weekend", "is_night")
FEATURE_SETS = {
    "base": _BASE_FEATURES,
    "customer": (*_BASE_FEATURES, *FEATURE_WINDOWS.customer_columns),
    "terminal": (*_BASE_FEATURES, *FEATURE_WINDOWS.terminal_columns),
    "all": FEATURES,
}

# Each fit keeps its own cached copy of the training rows while it runs.
MAX_CONCURRENT_FITS = 4

Setting = TypeVar("Setting")
Result = TypeVar("Result")


def search_penalty(
    train_df: DataFrame,
    validation_df: DataFrame,
    penalties: Sequence[float] = PENALTIES,
) -> tuple[DataFrame, LogisticFit | None]:
    """Return the losses for each regularization penalty and the fit with lowest validation loss.

    Ties go to the larger penalty. Returns an empty report and None if the training data is
    missing a class or there are no labeled, scorable validation rows.
    """
    spark = train_df.sparkSession
    schema = (
        "candidate_no int, penalty double, train_objective double, validation_loss double,"
        " chosen boolean"
    )
    training_set = TrainingSet.of(train_df)
    if (
        not training_set.has_both_classes
        or filter_labeled_scorable(validation_df).isEmpty()
    ):
        return create_small_dataframe(spark, [], schema), None
    fits = _run_concurrently(
        spark, lambda penalty: fit_logistic(training_set, penalty=penalty), penalties
    )
    losses = _compute_mean_losses(validation_df, fits)
    best_idx = min(range(len(fits)), key=lambda i: (losses[i], -penalties[i]))
    report = [
        (i + 1, penalties[i], fit.objective, losses[i], i == best_idx)
        for i, fit in enumerate(fits)
    ]
    return create_small_dataframe(spark, report, schema), fits[best_idx]


def ablate(
    train_df: DataFrame,
    test_df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
) -> DataFrame:
    """Return train and test loss per feature set, or no rows if the training data lacks a class."""
    spark = train_df.sparkSession
    training_set = TrainingSet.of(train_df)
    report = []
    if training_set.has_both_classes:
        subsets = list(feature_sets.values())
        fits = _run_concurrently(
            spark, lambda features: fit_logistic(training_set, features), subsets
        )
        train_losses = [fit.objective for fit in fits]
        report = zip(
            feature_sets,
            map(len, subsets),
            train_losses,
            _compute_mean_losses(test_df, fits),
        )
    schema = "feature_set string, n_features int, train_loss double, test_loss double"
    return create_small_dataframe(spark, report, schema)


def backtest(
    df: DataFrame,
    test_starts: Sequence[date],
    train_days: int = 30,
    test_days: int = 7,
    delay_days: int = FEATURE_WINDOWS.label_delay_days,
) -> DataFrame:
    """Run a walk-forward backtest, retraining on the labels available at each of `test_starts`."""
    spark = df.sparkSession

    def train_fold(start: date) -> tuple[int, LogisticFit | None]:
        training_set = TrainingSet.of(
            df.filter(_in_day_range(start, -delay_days - train_days, -delay_days))
        )
        return training_set.size, fit_logistic(training_set)

    folds, prediction_dfs = [], []
    for start, (n_train, fit) in zip(
        test_starts, _run_concurrently(spark, train_fold, test_starts)
    ):
        folds.append((start, n_train, fit and fit.objective))
        is_flagged = fit.model.margin() > 0 if fit else F.lit(False)
        test_df = (
            filter_labeled_scorable(df)
            .filter(_in_day_range(start, 0, test_days))
            .withColumn("test_start", F.lit(start))
        )
        prediction_dfs.append(
            test_df.select("test_start", "tx_fraud", is_flagged.alias("flagged"))
        )

    by_fold = reduce(DataFrame.union, prediction_dfs).groupBy("test_start")
    is_fitted = F.col("train_loss").isNotNull()
    return (
        create_small_dataframe(
            spark, folds, "test_start date, n_train bigint, train_loss double"
        )
        .join(
            by_fold.agg(*metrics.decision_counts(F.col("flagged"))),
            "test_start",
            "left",
        )
        .fillna(0, ["n_rows", "n_frauds"])
        .select(
            "test_start",
            "n_train",
            F.col("n_rows").alias("n_test"),
            F.col("n_frauds").alias("n_test_frauds"),
            "train_loss",
            F.when(is_fitted, metrics.recall_pct()).alias("recall_pct"),
            F.when(is_fitted, metrics.roc()).alias("roc"),
        )
    )


def _in_day_range(origin: date, start: int, end: int) -> Column:
    """Check whether `ts` is in [`start`, `end`), given as day offsets from `origin`."""
    midnight = utc(origin)
    return (F.col("ts") >= midnight + timedelta(start)) & (
        F.col("ts") < midnight + timedelta(end)
    )


def _compute_mean_losses(
    df: DataFrame, fits: Sequence[LogisticFit]
) -> list[float | None]:
    scored_df = compute_margins_by_version(
        filter_labeled_scorable(df),
        {i: fit.model for i, fit in enumerate(fits)},
        "tx_fraud",
    )
    mean_loss = F.avg(metrics.log_loss(F.col("margin")))
    losses = dict(scored_df.groupBy("model_version").agg(mean_loss).collect())
    return [losses.get(i) for i in range(len(fits))]


def _run_concurrently(
    spark: SparkSession, func: Callable[[Setting], Result], settings: Sequence[Setting]
) -> list[Result]:
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        # Wrap `func` once per setting so threads do not share Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), setting)
            for setting in settings
        ]
        return [future.result() for future in futures]
