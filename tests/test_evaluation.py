"""Tests for model metrics against MLlib's evaluator and brute-force references, plus edge cases."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tests import brute_force
from tests.rows import (
    DAY,
    NOON,
    MODEL_VERSIONS,
    make_feature_row,
    make_df,
    make_training_rows,
    make_model,
)
from txrisk.operators import alerts, evaluation, ranking, scoring
from txrisk.schemas import FEATURE_ROW_SCHEMA

ROWS = make_training_rows(1500, seed=1, start=NOON, days=12)
CAUGHT = make_feature_row(1, amount=500.0, fraud=1)
MISSED = make_feature_row(2, fraud=1)
PASSED = make_feature_row(3)


@pytest.fixture
def table(spark):
    return lambda rows: make_df(spark, rows, FEATURE_ROW_SCHEMA)


def test_prediction_and_probability_roc_auc_match_mllib(table):
    scored = scoring.with_score(table(ROWS), MODEL_VERSIONS[2])

    def compute_mllib_auc(column: str):
        evaluator = BinaryClassificationEvaluator(labelCol="tx_fraud", numBins=0)
        return pytest.approx(
            evaluator.setRawPredictionCol(column).evaluate(scored), rel=1e-12
        )

    versions = {2: MODEL_VERSIONS[2]}
    assert evaluation.evaluate_versions(
        table(ROWS), versions
    ).first().roc == compute_mllib_auc("prediction")
    metrics = ranking.compute_ranking_metrics(table(ROWS), versions).first()
    assert metrics.roc_auc == compute_mllib_auc("fraud_probability")


@pytest.mark.parametrize(
    "rows, recall_pct, roc",
    [
        ([CAUGHT, MISSED, PASSED], 50.0, 0.75),
        ([MISSED, PASSED], 0.0, 0.5),
        ([CAUGHT, MISSED], 50.0, None),
        (
            [PASSED, CAUGHT | {"tx_fraud": None}, CAUGHT | {"is_night": None}],
            None,
            None,
        ),
        ([], None, None),
    ],
)
def test_undefined_metrics_are_null(table, rows, recall_pct, roc):
    (metrics,) = evaluation.evaluate_versions(
        table(rows), {2: MODEL_VERSIONS[2]}
    ).collect()
    assert (metrics.recall_pct, metrics.roc) == (recall_pct, roc)


def test_zero_margin_predicts_non_fraud_and_large_margins_do_not_overflow(table):
    df = table([make_feature_row(1, amount=amount) for amount in (-1e9, 128.0, 1e9)])
    scored = scoring.with_score(df, MODEL_VERSIONS[2]).select(
        "fraud_probability", "prediction"
    )
    assert scored.collect() == [(0.0, 0.0), (0.5, 0.0), (1.0, 1.0)]
    loss = (
        evaluation.evaluate_by_group(df, MODEL_VERSIONS[2], "customer_id")
        .first()
        .log_loss
    )
    assert loss == pytest.approx(1e9 / 32 / 3)


def test_budget_threshold_does_not_split_tied_rows(table):
    tied = [make_feature_row(1, amount=300.0, fraud=label) for label in (1, 0, 0)]
    df = table([CAUGHT, *tied, *[PASSED] * 98])
    thresholds = ranking.find_thresholds_for_budgets(
        df, {2: MODEL_VERSIONS[2]}, per_mille=[19, 20]
    )
    actual = thresholds.select(
        "budget_per_mille", "true_positives", "false_positives"
    ).collect()
    assert sorted(actual) == [(19, 1, 0), (20, 2, 2)]


def test_weekly_auc_is_within_tolerance_even_if_all_margins_share_a_bin(table):
    versions = {1: make_model(-3.0, tx_amount=1e-9), 2: MODEL_VERSIONS[2]}
    single_class_row = make_feature_row(0, NOON - 7 * DAY)
    weekly_metrics = ranking.compute_weekly_auc(
        table([single_class_row, *ROWS]), versions
    ).collect()
    assert len(weekly_metrics) == 2 * 3
    for version, week_start, n_rows, n_frauds, auc in weekly_metrics:
        rows = [
            row
            for row in [single_class_row, *ROWS]
            if 0 <= (row["ts"].date() - week_start).days < 7
        ]
        labels = brute_force.labels(rows)
        assert (n_rows, n_frauds) == (len(rows), labels.sum())
        if n_frauds:
            exact_auc = brute_force.pairwise_roc_auc(
                brute_force.margins(rows, versions[version]), labels
            )
            assert auc == pytest.approx(exact_auc, abs=0.002)
        else:
            assert auc is None


def test_bootstrap_matches_row_level_resampling(table):
    is_fraud = brute_force.labels(ROWS) == 1
    staging_pred, latest_pred = (
        brute_force.margins(ROWS, MODEL_VERSIONS[n]) > 0 for n in (2, 3)
    )
    pred_diff = latest_pred.astype(int) - staging_pred

    def compute_deltas(indices) -> tuple[float, float]:
        recall_delta = pred_diff[indices][is_fraud[indices]].mean()
        return (
            recall_delta,
            (recall_delta - pred_diff[indices][~is_fraud[indices]].mean()) / 2,
        )

    resamples = np.random.default_rng(7).integers(len(ROWS), size=(4000, len(ROWS)))
    lows, highs = np.percentile(
        [compute_deltas(indices) for indices in resamples], [2.5, 97.5], axis=0
    )
    report = evaluation.bootstrap_metric_deltas(
        table(ROWS), MODEL_VERSIONS[2], MODEL_VERSIONS[3]
    ).collect()
    assert [row.metric_name for row in report] == ["recall", "roc"]
    for row, observed, low, high in zip(
        report, compute_deltas(slice(None)), lows, highs
    ):
        assert row.observed_gap == pytest.approx(observed)
        assert (row.gap_low, row.gap_high) == pytest.approx(
            (low, high), abs=(high - low) / 20
        )
    assert (
        evaluation.bootstrap_metric_deltas(
            table(ROWS[::-1]), MODEL_VERSIONS[2], MODEL_VERSIONS[3]
        ).collect()
        == report
    )


def test_bootstrap_returns_null_for_single_class_input(table):
    report = evaluation.bootstrap_metric_deltas(
        table([CAUGHT]), MODEL_VERSIONS[2], MODEL_VERSIONS[3]
    ).collect()
    assert report == [("recall", None, None, None), ("roc", None, None, None)]


def test_feature_contributions_are_mean_centred_with_ties_broken_by_feature_order(
    table,
):
    df = table([make_feature_row(1, amount=138.0, terminal_id_risk_7=3.0), PASSED])
    assert alerts.explain_alerts(df, MODEL_VERSIONS[2]).collect() == [
        (1, 1, "terminal_id_risk_7", 3.0, 3.0),
        (1, 2, "tx_amount", 138.0, 2.0),
        (1, 3, "is_weekend", 0.0, 0.0),
    ]
