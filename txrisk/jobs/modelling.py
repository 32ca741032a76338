"""Jobs that train, validate and promote versions of the fraud model."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.metrics import DECISION_COUNTS, probability
from txrisk.functions.numbers import all_true_names
from txrisk.jobs.feature_store import features_for_dates
from txrisk.jobs.paths import overwrites
from txrisk.model import LinearModel, Model, MLlibModel
from txrisk.operators import evaluation, experiments, scoring, traffic
from txrisk.operators.training import TrainingSet, fit_forest, fit_logistic
from txrisk.schemas import BIGINT, DOUBLE, EVENT_FIELDS, FEATURES, struct
from txrisk.settings import (
    TEST_PERIOD,
    TRAINING_PERIOD,
    VALIDATION_PERIOD,
    FEATURE_WINDOWS,
    Period,
)
from txrisk.sources.literals import create_small_dataframe
from txrisk.sources.metric_log import log_run, new_run_id
from txrisk.sources.registry import Registry
from txrisk.sources.saved_models import (
    WEIGHTS_SCHEMA,
    load_model,
    read_weights,
    save_model,
)
from txrisk.sources.tables import read_periods, read_table, write_table
from txrisk.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

# Placeholder used when no model could be fitted, so that empty results keep their schema.
_ZERO_MODEL = LinearModel(0.0, (0.0,) * len(FEATURES))
_SINGLE_CLASS_MESSAGE = (
    "the training period lacks frauds or genuine payments, so no model was fitted"
)

_RELEASE_SCHEMA = struct(
    transaction_id=BIGINT,
    tx_fraud=BIGINT,
    candidate_version=BIGINT,
    candidate_probability=DOUBLE,
    serving_probability=DOUBLE,
    candidate_roc=DOUBLE,
    serving_roc=DOUBLE,
    next_version=BIGINT,
)


@overwrites("model_path")
def train(
    spark: SparkSession,
    transactions: str,
    model_path: str,
    registry: str,
    metric_log: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    is_clean: bool = False,
) -> DataFrame:
    """Train a model from transactions, log its ROC AUC, and save and register it.

    Features are computed before the split, so the first rows of each period have their full
    history. Returns one row of metrics per period, computed with the reloaded model.
    """
    source_df = read_table(spark, transactions)
    # This scans two columns. `observe` would avoid the scan, but once a session has used it,
    # Spark 4.1 can no longer send a newly fitted MLlib model to a task.
    log.info("transactions: %s", traffic.compute_time_range(source_df).first().asDict())
    start_date = min(training.start, test.start).date()
    end_date = max(training.end, test.end).date()
    with scratch_scope(spark) as retain:
        features_df = features_for_dates(
            source_df, start_date, end_date, FEATURE_WINDOWS, is_clean
        )
        events_df = materialize(features_df.select(*EVENT_FIELDS))
        fit = fit_logistic(TrainingSet.of(events_df.filter(training.holds())))
        if fit is None:
            log.warning(_SINGLE_CLASS_MESSAGE)
            return retain(
                _period_report(events_df, _ZERO_MODEL, training, test).limit(0)
            )
        save_model(spark, model_path, fit.stages, fit.model)
        model = load_model(spark, model_path)
        report_df = retain(_period_report(events_df, model, training, test))

    run_id = new_run_id()
    metrics = {f"ROC-{row.period_name}": row.roc for row in report_df.collect()}
    log_run(spark, metric_log, run_id, "train", metrics)
    log.info("registered version %d", Registry(spark, registry).publish(model, run_id))
    return report_df


def validate(
    spark: SparkSession,
    features: str,
    registry: str,
    metric_log: str,
    latest: int | None = None,
    staging: int | None = None,
    period: Period = VALIDATION_PERIOD,
) -> DataFrame:
    """Compare two model versions on one period and log the ROC AUC and recall of each.

    `latest` defaults to the highest version and `staging` to the serving version.
    """
    model_registry = Registry(spark, registry)
    versions_by_role = {
        "latest": model_registry.latest_version() if latest is None else latest,
        "staging": model_registry.serving_version() if staging is None else staging,
    }
    validation_df = read_periods(spark, features, period)
    report_df = _compare_versions(
        validation_df, model_registry, versions_by_role, metric_log, new_run_id()
    )
    return report_df.drop("true_positives", "false_positives")


def retrain_and_promote(
    spark: SparkSession,
    features: str,
    registry: str,
    metric_log: str,
    training: Period = TRAINING_PERIOD,
    validation: Period = VALIDATION_PERIOD,
) -> DataFrame:
    """Fit and register a new version, promoting it only if it beats the serving ROC AUC."""
    model_registry = Registry(spark, registry)
    serving = model_registry.serving_version()
    fit = fit_logistic(TrainingSet.of(read_periods(spark, features, training)))
    validation_df = read_periods(spark, features, validation)
    report_df = _evaluate_candidate(
        model_registry, serving, fit and fit.model, validation_df, metric_log
    )
    return report_df.join(model_registry.table(), "model_version").select(
        "model_role",
        "model_version",
        "intercept",
        "weights",
        "recall_pct",
        "roc",
        "serves_next",
    )


@overwrites("target")
def release_forest(
    spark: SparkSession,
    features: str,
    registry: str,
    metric_log: str,
    target: str,
    serving: int | None = None,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    validation: Period = VALIDATION_PERIOD,
    trees: int = 32,
    depth: int = 7,
) -> DataFrame:
    """Fit and register a random forest, promoting it only if it beats the serving ROC AUC.

    Both models are loaded by version, and their test-period probabilities are written to `target`.
    """
    model_registry = Registry(spark, registry)
    serving = model_registry.serving_version() if serving is None else serving
    forest = fit_forest(
        TrainingSet.of(read_periods(spark, features, training)), trees, depth
    )
    if forest is None:
        log.warning(_SINGLE_CLASS_MESSAGE)
        return write_table(create_small_dataframe(spark, [], _RELEASE_SCHEMA), target)

    validation_df = read_periods(spark, features, validation)
    report_rows = _evaluate_candidate(
        model_registry, serving, MLlibModel(forest), validation_df, metric_log
    ).collect()
    report_by_role = {row.model_role: row for row in report_rows}
    models = {
        role: model_registry.load(row.model_version)
        for role, row in report_by_role.items()
    }
    scored_df = scoring.with_margins(
        scoring.filter_labeled_scorable(read_periods(spark, features, test)), **models
    )
    columns = {
        "candidate_version": F.lit(report_by_role["candidate"].model_version),
        "next_version": F.lit(
            next(row.model_version for row in report_rows if row.serves_next)
        ),
        **{f"{role}_probability": probability(F.col(role)) for role in report_by_role},
        **{
            f"{role}_roc": F.lit(row.roc).cast("double")
            for role, row in report_by_role.items()
        },
    }
    return write_table(scored_df.withColumns(columns).to(_RELEASE_SCHEMA), target)


@overwrites("model_path")
def fit_weights(
    spark: SparkSession,
    features: str,
    model_path: str,
    training: Period = TRAINING_PERIOD,
) -> DataFrame:
    """Fit and save the logistic regression, and return its saved intercept and weights."""
    if fit := fit_logistic(TrainingSet.of(read_periods(spark, features, training))):
        save_model(spark, model_path, fit.stages, fit.model)
        weights_df = read_weights(spark, model_path)
    else:
        log.warning(_SINGLE_CLASS_MESSAGE)
        weights_df = create_small_dataframe(spark, [], WEIGHTS_SCHEMA)
    terms = F.array_prepend("weights", F.col("intercept"))
    term_name = F.get(F.lit(["intercept", *FEATURES]), "term_index").alias("term_name")
    terms_df = weights_df.select(F.posexplode(terms).alias("term_index", "weight"))
    return terms_df.select("term_index", term_name, "weight")


@overwrites("model_path", "target")
def fit_and_score(
    spark: SparkSession,
    features: str,
    model_path: str,
    target: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    balanced: bool = False,
) -> DataFrame:
    """Fit and save the logistic regression, and write its training and test predictions.

    `balanced` weights both classes equally, raising recall at the cost of more false positives.
    """
    training_set = TrainingSet.of(read_periods(spark, features, training))
    labeled_df = _assign_periods(
        scoring.filter_labeled_scorable(read_periods(spark, features, training, test)),
        training,
        test,
    )
    if fit := fit_logistic(training_set, balanced=balanced):
        save_model(spark, model_path, fit.stages, fit.model)
        scored_df = scoring.with_score(labeled_df, fit.model)
    else:
        log.warning(_SINGLE_CLASS_MESSAGE)
        scored_df = scoring.with_score(labeled_df.limit(0), _ZERO_MODEL)
    columns = [
        "transaction_id",
        "period_name",
        "tx_fraud",
        "fraud_probability",
        "prediction",
    ]
    return write_table(scored_df.select(columns), target)


@overwrites("model_path", "target")
def fit_challenger(
    spark: SparkSession,
    features: str,
    model_path: str,
    target: str,
    training: Period = TRAINING_PERIOD,
    test: Period = TEST_PERIOD,
    trees: int = 32,
    depth: int = 7,
) -> DataFrame:
    """Fit and save a random forest as a non-linear challenger, and write its test predictions."""
    test_df = scoring.filter_labeled_scorable(read_periods(spark, features, test))
    if forest := fit_forest(
        TrainingSet.of(read_periods(spark, features, training)), trees, depth
    ):
        save_model(spark, model_path, forest)
        scored_df = scoring.with_score(test_df, MLlibModel(forest))
    else:
        log.warning(_SINGLE_CLASS_MESSAGE)
        scored_df = scoring.with_score(test_df.limit(0), _ZERO_MODEL)
    columns = ["transaction_id", "tx_fraud", "fraud_probability", "prediction"]
    return write_table(scored_df.select(columns), target)


@overwrites("model_path")
def search_penalty(
    spark: SparkSession,
    features: str,
    model_path: str,
    training: Period = TRAINING_PERIOD,
    validation: Period = VALIDATION_PERIOD,
) -> DataFrame:
    """Tune the regularisation strength and save the model with the best validation score."""
    report_df, best_fit = experiments.search_penalty(
        read_periods(spark, features, training),
        read_periods(spark, features, validation),
    )
    if best_fit:
        save_model(spark, model_path, best_fit.stages, best_fit.model)
    return report_df


def _assign_periods(df: DataFrame, training: Period, test: Period) -> DataFrame:
    period_names = all_true_names({"train": training.holds(), "test": test.holds()})
    return df.withColumn("period_name", F.explode(period_names))


def _period_report(
    df: DataFrame, model: LinearModel, training: Period, test: Period
) -> DataFrame:
    metrics_df = evaluation.evaluate_by_group(
        _assign_periods(df, training, test), model, "period_name"
    )
    periods_df = create_small_dataframe(
        df.sparkSession, [("train",), ("test",)], "period_name string"
    )
    return periods_df.join(metrics_df, "period_name", "left").fillna(
        0, list(DECISION_COUNTS)
    )


def _evaluate_candidate(
    model_registry: Registry,
    serving: int,
    candidate: Model | None,
    df: DataFrame,
    metric_log: str,
) -> DataFrame:
    """Register `candidate`, promote it if it beats `serving` on `df`, and add `serves_next`."""
    versions_by_role = {"serving": serving}
    run_id = new_run_id()
    model_registry.load_versions(serving)
    if candidate:
        versions_by_role["candidate"] = model_registry.publish(candidate, run_id)
    else:
        log.warning(_SINGLE_CLASS_MESSAGE)

    report_df = _compare_versions(
        df, model_registry, versions_by_role, metric_log, run_id
    )
    auc_by_role = {
        row.model_role: row.roc for row in report_df.dropna(subset="roc").collect()
    }
    should_promote = (
        len(auc_by_role) == 2 and auc_by_role["candidate"] > auc_by_role["serving"]
    )
    selected_role = "candidate" if should_promote else "serving"
    model_registry.serve(versions_by_role[selected_role])
    log.info("version %d serves next", versions_by_role[selected_role])
    return report_df.withColumn("serves_next", F.col("model_role") == selected_role)


def _compare_versions(
    df: DataFrame,
    model_registry: Registry,
    versions_by_role: Mapping[str, int],
    metric_log: str,
    run_id: str,
) -> DataFrame:
    """Evaluate each model version on `df` and log its metrics under its role name."""
    spark = df.sparkSession
    metrics_df = evaluation.evaluate_versions(
        df, model_registry.load_versions(*versions_by_role.values())
    )
    roles_df = create_small_dataframe(
        spark, versions_by_role.items(), "model_role string, model_version bigint"
    )
    role_metrics_df = roles_df.join(metrics_df, "model_version").select(
        "model_role", *metrics_df.columns
    )
    report_df = materialize(role_metrics_df)
    metrics = {}
    for row in report_df.collect():
        metrics[f"ROC-{row.model_role}"] = row.roc
        metrics[f"Acc-{row.model_role}"] = row.recall_pct
    log_run(spark, metric_log, run_id, "validate", metrics)
    return report_df
