from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import arrivals, events, feature_stats, scoring, traffic
from txrisk.plans.ingest.queries import clean_transactions
from txrisk.settings import TRAINING_PERIOD
from txrisk.sources.dataset import Dataset


def time_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range of the raw transactions."""
    return traffic.compute_time_range(_read_transactions(spark, data_dir))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid and distinct values in each raw transaction column."""
    return traffic.profile_columns(_read_transactions(spark, data_dir))


def daily_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily clean transaction counts and amounts by label and fraud scenario."""
    return traffic.daily_fraud_summary(clean_transactions(spark, data_dir))


def riskiest_terminals_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terminals with the highest lagged 7-day fraud rate per date."""
    return traffic.rank_riskiest_terminals(clean_transactions(spark, data_dir))


def label_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure days from transaction to label correction, to validate the assumed label delay."""
    arrivals_df = Dataset(spark, data_dir).read("tx_arrivals")
    return arrivals.compute_label_delays(
        clean_transactions(spark, data_dir), arrivals_df
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per date and label."""
    return traffic.estimate_amount_quantiles(_read_transactions(spark, data_dir))


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active customers and terminals in each feature window."""
    return traffic.estimate_active_counts(_read_transactions(spark, data_dir))


def approx_hot_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals that account for at least 1% of all transactions or of all frauds."""
    return traffic.find_hot_terminals(_read_transactions(spark, data_dir))


def feature_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's range, mean and dispersion by fraud label."""
    return feature_stats.summarize_by_label(Dataset(spark, data_dir).features())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label in the training period."""
    train_df = Dataset(spark, data_dir).features(TRAINING_PERIOD)
    return feature_stats.compute_correlations(scoring.filter_labeled_scorable(train_df))


def feature_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored feature rows that violate the feature definitions, by rule."""
    return feature_stats.find_rule_violations(Dataset(spark, data_dir).features())


def feature_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's weekly distribution drift from the training period."""
    return feature_stats.compute_weekly_drift(
        Dataset(spark, data_dir).features(), TRAINING_PERIOD
    )


def serving_feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving feature skew between the training period and the scoring topic."""
    train_df = scoring.filter_scorable(
        Dataset(spark, data_dir).features(TRAINING_PERIOD)
    )
    serving_df = events.decode_messages(
        Dataset(spark, data_dir).read("scoring_messages")
    )
    return feature_stats.compute_serving_skew(train_df, serving_df.filter("valid"))


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("card_transactions")
