from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs import modelling
from txrisk.model import LinearModel
from txrisk.operators import alerts, evaluation, ranking
from txrisk.settings import (
    LATEST_VERSION,
    STAGING_VERSION,
    TEST_PERIOD,
    VALIDATION_PERIOD,
)
from txrisk.sources.dataset import Dataset
from txrisk.sources.workspace import new_scratch_path


def validate_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return validation-week metrics for the latest and staging versions."""
    dataset = Dataset(spark, data_dir)
    return modelling.validate(
        spark,
        dataset.path("feature_rows"),
        dataset.registry.path,
        metric_log=new_scratch_path(spark, "metrics"),
        latest=LATEST_VERSION,
        staging=STAGING_VERSION,
    )


def confusion_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's confusion matrix and derived metrics on the test period."""
    dataset = Dataset(spark, data_dir)
    return evaluation.compute_confusion_matrix(
        dataset.features(TEST_PERIOD), dataset.registry.load_versions()
    )


def ranking_quality_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's exact ROC AUC and average precision on the test period."""
    dataset = Dataset(spark, data_dir)
    return ranking.compute_ranking_metrics(
        dataset.features(TEST_PERIOD), dataset.registry.load_versions()
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's test-period ROC and precision-recall curves in 1% threshold steps."""
    dataset = Dataset(spark, data_dir)
    return evaluation.threshold_sweep(
        dataset.features(TEST_PERIOD), dataset.registry.load_versions()
    )


def threshold_for_alarm_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each version's best threshold for false positive rate budgets of 0.1%, 1% and 5%."""
    dataset = Dataset(spark, data_dir)
    return ranking.find_thresholds_for_budgets(
        dataset.features(TEST_PERIOD), dataset.registry.load_versions()
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version's predicted probabilities with observed test-period fraud rates."""
    dataset = Dataset(spark, data_dir)
    return evaluation.compute_calibration(
        dataset.features(TEST_PERIOD), dataset.registry.load_versions()
    )


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's daily recall and ROC AUC to detect model degradation."""
    dataset = Dataset(spark, data_dir)
    return evaluation.compute_daily_metrics(
        dataset.features(), dataset.registry.load_versions()
    )


def approx_weekly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each version's weekly threshold-free ROC AUC within a small, checked error bound."""
    dataset = Dataset(spark, data_dir)
    return ranking.compute_weekly_auc(
        dataset.features(), dataset.registry.load_versions()
    )


def recall_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's recall per fraud scenario, by transaction count and by amount."""
    dataset = Dataset(spark, data_dir)
    return evaluation.recall_by_scenario(
        dataset.features(), dataset.registry.load_versions()
    )


def model_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that the latest and staging versions classify differently."""
    dataset = Dataset(spark, data_dir)
    return evaluation.find_disagreements(
        dataset.features(), *_load_staging_and_latest(dataset)
    )


def bootstrap_version_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the latest version significantly outperforms staging on the validation week."""
    dataset = Dataset(spark, data_dir)
    return evaluation.bootstrap_metric_deltas(
        dataset.features(VALIDATION_PERIOD), *_load_staging_and_latest(dataset)
    )


def daily_top_customer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most suspicious customers per date, as scored by the serving model."""
    dataset = Dataset(spark, data_dir)
    return alerts.rank_suspicious_customers(
        dataset.features(), dataset.registry.load(STAGING_VERSION)
    )


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that raise the score most for each serving model alert."""
    dataset = Dataset(spark, data_dir)
    return alerts.explain_alerts(
        dataset.features(), dataset.registry.load(STAGING_VERSION)
    )


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the metric log by run and metric, and add the change from the previous run."""
    return evaluation.metric_history(Dataset(spark, data_dir).read("run_metrics"))


def _load_staging_and_latest(dataset: Dataset) -> tuple[LinearModel, LinearModel]:
    models = dataset.registry.load_versions(STAGING_VERSION, LATEST_VERSION)
    return models[STAGING_VERSION], models[LATEST_VERSION]
