from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs import modelling, upkeep
from txrisk.operators import evaluation, experiments
from txrisk.settings import STAGING_VERSION, TEST_PERIOD, TRAINING_PERIOD
from txrisk.sources.dataset import Dataset
from txrisk.sources.literals import create_small_dataframe
from txrisk.sources.registry import Registry
from txrisk.sources.workspace import new_scratch_path


def train_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a model from the transactions and return its training and test metrics."""
    output_dir = new_scratch_path(spark, "train")
    return modelling.train(
        spark,
        Dataset(spark, data_dir).path("card_transactions"),
        model_path=f"{output_dir}/latest",
        registry=f"{output_dir}/registry",
        metric_log=f"{output_dir}/metrics",
    )


def fit_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the feature table and return its intercept and weights."""
    features_path = Dataset(spark, data_dir).path("feature_rows")
    return modelling.fit_weights(spark, features_path, new_scratch_path(spark, "model"))


def saved_model_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a saved MLlib model and its registered version agree on every row's score."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "parity")
    model_path = f"{output_dir}/model"
    registry = Registry(spark, f"{output_dir}/registry")
    if modelling.fit_weights(spark, dataset.path("feature_rows"), model_path).isEmpty():
        return create_small_dataframe(spark, [], evaluation.PARITY_SCHEMA)
    model = registry.load(upkeep.register_model(spark, model_path, registry.path))
    return evaluation.parity(dataset.features(), PipelineModel.load(model_path), model)


def fit_and_score_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the feature table and return its training and test predictions."""
    features_path = Dataset(spark, data_dir).path("feature_rows")
    output_dir = new_scratch_path(spark, "fit")
    return modelling.fit_and_score(
        spark, features_path, f"{output_dir}/model", f"{output_dir}/predictions"
    )


def class_weighted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with balanced class weights and return its training and test predictions."""
    features_path = Dataset(spark, data_dir).path("feature_rows")
    output_dir = new_scratch_path(spark, "fit")
    return modelling.fit_and_score(
        spark,
        features_path,
        f"{output_dir}/model",
        f"{output_dir}/predictions",
        balanced=True,
    )


def forest_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest challenger on the same features and return its test predictions."""
    features_path = Dataset(spark, data_dir).path("feature_rows")
    output_dir = new_scratch_path(spark, "forest")
    return modelling.fit_challenger(
        spark, features_path, f"{output_dir}/model", f"{output_dir}/predictions"
    )


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five regularization strengths and identify the best on the validation week."""
    features_path = Dataset(spark, data_dir).path("feature_rows")
    return modelling.search_penalty(
        spark, features_path, new_scratch_path(spark, "model")
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the customer and terminal feature groups each improve log loss."""
    dataset = Dataset(spark, data_dir)
    return experiments.ablate(
        dataset.features(TRAINING_PERIOD), dataset.features(TEST_PERIOD)
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining over the full weeks of the test period."""
    num_weeks = (TEST_PERIOD.end - TEST_PERIOD.start) // timedelta(weeks=1)
    week_starts = [
        TEST_PERIOD.start.date() + timedelta(weeks=week) for week in range(num_weeks)
    ]
    return experiments.backtest(Dataset(spark, data_dir).features(), week_starts)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, compare with the serving version and decide on promotion, using a registry copy."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "retrain")
    registry = dataset.registry.copy_to(f"{output_dir}/registry")
    return modelling.retrain_and_promote(
        spark, dataset.path("feature_rows"), registry.path, f"{output_dir}/metrics"
    )


def forest_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a forest in a registry copy; return test scores for it and the serving version."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "release")
    return modelling.release_forest(
        spark,
        dataset.path("feature_rows"),
        dataset.registry.copy_to(f"{output_dir}/registry").path,
        metric_log=f"{output_dir}/metrics",
        target=f"{output_dir}/predictions",
        serving=STAGING_VERSION,
    )
