"""Tests that catalog queries with no SQL equivalent use the correct periods, versions and tables."""

import json
from datetime import date, datetime

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import (
    fit_exact_logistic,
    decision_roc_auc,
    log_loss,
    probabilities,
    filter_by_period,
)
from tests.compare import get_file_mtimes
from tests.rows import (
    DAY,
    NOON,
    MODEL_VERSIONS,
    make_event_json,
    make_feature_row,
    make_df,
    make_training_rows,
    line,
    make_message,
    make_model,
    make_payment,
    random_payments,
    store,
    model_version_rows,
)
from txrisk.jobs import serving
from txrisk.plans.catalog import QUERIES
from txrisk.schemas import (
    DELIVERED_MESSAGE_SCHEMA,
    KEYED_MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
)
from txrisk.settings import TEST_PERIOD, TRAINING_PERIOD, VALIDATION_PERIOD
from txrisk.sources.dataset import TABLE_SCHEMAS
from txrisk.sources.topics import ArchiveSource, FolderTopic

ROWS = make_training_rows(3000, seed=2, start=datetime(2022, 9, 28), days=68)
TRAIN, HELD_OUT, WEEK = (
    filter_by_period(ROWS, period)
    for period in (TRAINING_PERIOD, TEST_PERIOD, VALIDATION_PERIOD)
)
SENT_ROWS = ROWS[:200]
PAYMENTS = random_payments(600, seed=4, days=60)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    whole_second_rows = [row | {"tx_datetime": NOON} for row in PAYMENTS[:20]]
    tables = {
        "feature_rows": ROWS,
        "card_transactions": PAYMENTS,
        "tx_file_lines": [{"line_text": line(row)} for row in whole_second_rows * 2],
        "scoring_messages": [
            make_message(*pair) for pair in enumerate([*SENT_ROWS, *SENT_ROWS, "{"])
        ],
        "model_versions": model_version_rows(),
    }
    base_dir = tmp_path_factory.mktemp("ready-made")
    for name, rows in tables.items():
        store(base_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(base_dir)


@pytest.fixture
def run(spark, data_dir):
    return lambda name: sorted(QUERIES[name](spark, data_dir).collect())


def get_transaction_ids(rows) -> list[int]:
    return [row["transaction_id"] for row in rows]


def test_train_model_job(run):
    feature_rows = brute_force.feature_table(PAYMENTS)
    test_metrics, train_metrics = run("train_model_job")
    train_rows = filter_by_period(feature_rows, TRAINING_PERIOD)
    assert (train_metrics.n_rows, test_metrics.n_rows) == (
        len(train_rows),
        len(filter_by_period(feature_rows, TEST_PERIOD)),
    )
    assert train_metrics.log_loss == pytest.approx(
        log_loss(train_rows, fit_exact_logistic(train_rows)), abs=1e-4
    )


@pytest.mark.parametrize("amount", [1e12, 1e15])
def test_training_reaches_minimum_loss_when_outlier_skews_rolling_means(
    spark, tmp_path, amount
):
    payments = [
        *PAYMENTS,
        make_payment(-1, NOON - 40 * DAY, customer=2, amount=amount, fraud=1),
    ]
    store(tmp_path / "card_transactions.parquet", payments)
    _, train_metrics = sorted(
        QUERIES["train_model_job"](spark, str(tmp_path)).collect()
    )
    min_loss = brute_force.min_log_loss(
        filter_by_period(brute_force.feature_table(payments), TRAINING_PERIOD)
    )
    assert train_metrics.log_loss == pytest.approx(min_loss, abs=1e-4)


def test_fit_model_weights(run):
    model = make_model(**{name: weight for _, name, weight in run("fit_model_weights")})
    assert log_loss(TRAIN, model) == pytest.approx(
        log_loss(TRAIN, fit_exact_logistic(TRAIN)), abs=1e-4
    )


@pytest.mark.parametrize(
    "name, balanced", [("fit_and_score_periods", False), ("class_weighted_model", True)]
)
def test_fitted_predictions(run, name, balanced):
    scored_rows = run(name)
    reference_model = fit_exact_logistic(TRAIN, balanced=balanced)
    for period, rows in (("train", TRAIN), ("test", HELD_OUT)):
        period_scores = [
            row.fraud_probability for row in scored_rows if row.period_name == period
        ]
        assert period_scores == pytest.approx(
            probabilities(rows, reference_model), abs=0.005
        )


def test_forest_challenger(run):
    scored_rows = run("forest_challenger")
    scores = np.array([row.fraud_probability for row in scored_rows])
    assert get_transaction_ids(scored_rows) == get_transaction_ids(HELD_OUT)
    assert brute_force.pairwise_roc_auc(scores, brute_force.labels(HELD_OUT)) > 0.8


def test_penalty_search(run):
    for row in run("penalty_search"):
        reference_model = fit_exact_logistic(TRAIN, penalty=row.penalty)
        assert row.validation_loss == pytest.approx(
            log_loss(WEEK, reference_model), abs=1e-3
        )


def test_feature_group_ablation(run):
    baseline, *_ = run("feature_group_ablation")
    losses = [log_loss(rows, fit_exact_logistic(TRAIN)) for rows in (TRAIN, HELD_OUT)]
    assert [baseline.train_loss, baseline.test_loss] == pytest.approx(losses, abs=1e-3)


def test_rolling_backtest(run):
    folds = run("rolling_backtest")
    assert [fold.test_start for fold in folds] == [
        date(2022, 11, day) for day in (5, 12, 19, 26)
    ]
    for fold in folds:
        train_rows = [
            row
            for row in ROWS
            if -37 <= (row["ts"].date() - fold.test_start).days <= -8
        ]
        assert fold.train_loss == pytest.approx(
            log_loss(train_rows, fit_exact_logistic(train_rows)), abs=1e-4
        )


def test_retrain_and_promote(run):
    candidate, incumbent = run("retrain_and_promote")
    assert (candidate.model_version, incumbent.model_version) == (4, 2)
    assert incumbent.roc == pytest.approx(decision_roc_auc(WEEK, MODEL_VERSIONS[2]))
    assert candidate.roc == pytest.approx(
        decision_roc_auc(WEEK, fit_exact_logistic(TRAIN)), abs=0.01
    )
    assert (
        candidate.serves_next
        == (candidate.roc > incumbent.roc)
        != incumbent.serves_next
    )


def test_forest_release_job(run):
    scored_rows = run("forest_release_job")
    validation_ids = set(get_transaction_ids(WEEK))
    first_row = scored_rows[0]
    validation_rows = [
        row for row in scored_rows if row.transaction_id in validation_ids
    ]
    predictions = np.array(
        [float(row.candidate_probability > 0.5) for row in validation_rows]
    )
    serving_scores = [row.serving_probability for row in scored_rows]
    assert serving_scores == pytest.approx(probabilities(HELD_OUT, MODEL_VERSIONS[2]))
    assert first_row.serving_roc == pytest.approx(
        decision_roc_auc(WEEK, MODEL_VERSIONS[2])
    )
    auc = brute_force.pairwise_roc_auc(predictions, brute_force.labels(WEEK))
    assert (first_row.candidate_version, first_row.candidate_roc) == (
        4,
        pytest.approx(auc),
    )
    assert first_row.next_version == (
        4 if first_row.candidate_roc > first_row.serving_roc else 2
    )


def test_repair_appends_missing_results_to_topic_and_is_idempotent(
    spark, registry, tmp_path
):
    amounts = [(1, 5.0), (2, 5.0), (2, 500.0), (3, 5.0)]
    messages = [
        make_message(n, make_feature_row(tx_id, amount=amount))
        for n, (tx_id, amount) in enumerate(amounts)
    ]
    source = ArchiveSource(store(tmp_path / "in", messages, DELIVERED_MESSAGE_SCHEMA))
    results_topic = FolderTopic(str(tmp_path / "results"))
    existing_results = [
        {"key": "2", "value": make_event_json(make_feature_row(1))},
        {"key": "3", "value": "{"},
    ]
    results_topic.batch_writer(spark)(
        make_df(spark, existing_results, KEYED_MESSAGE_SCHEMA), 0
    )

    added_df = serving.repair_results(spark, source, results_topic, registry)
    assert sorted(added_df.select("message_id", "prediction").collect()) == [
        (2, 1.0),
        (3, 0.0),
    ]
    mtimes_before = get_file_mtimes(results_topic.path)
    assert serving.repair_results(spark, source, results_topic, registry).isEmpty()
    assert (results_topic.read(spark).count(), get_file_mtimes(results_topic.path)) == (
        4,
        mtimes_before,
    )


def test_approx_amount_quantiles(run):
    for day, label, percentile, n_rows, amount in run("approx_amount_quantiles"):
        day_rows = [row for row in PAYMENTS if row["tx_datetime"].date() == day]
        amounts = np.array(
            [row["tx_amount"] for row in day_rows if row["tx_fraud"] == label]
        )
        assert n_rows == len(amounts)
        assert (
            np.mean(amounts < amount) <= percentile / 100 <= np.mean(amounts <= amount)
        )


def test_approx_active_counts(run):
    for day, days, *counts in run("approx_active_counts"):
        window_rows = [
            payment
            for payment in PAYMENTS
            if 0 <= (day - payment["tx_datetime"].date()).days < days
        ]
        assert counts == [
            len({row[key] for row in window_rows})
            for key in ("customer_id", "terminal_id")
        ]


def test_approx_weekly_auc(run):
    for version, week_start, *_, approx_auc in run("approx_weekly_auc"):
        week_rows = [
            row for row in ROWS if week_start <= row["ts"].date() < week_start + 7 * DAY
        ]
        margins = brute_force.margins(week_rows, MODEL_VERSIONS[version])
        exact_auc = brute_force.pairwise_roc_auc(margins, brute_force.labels(week_rows))
        assert approx_auc == pytest.approx(exact_auc, abs=0.005)


def test_bootstrap_version_gap(run):
    _, (_, auc_diff, ci_lower, ci_upper) = run("bootstrap_version_gap")
    assert auc_diff == pytest.approx(
        decision_roc_auc(WEEK, MODEL_VERSIONS[3])
        - decision_roc_auc(WEEK, MODEL_VERSIONS[2])
    )
    assert ci_lower < auc_diff < ci_upper


@pytest.mark.parametrize(
    "name, size", [("encode_feature_messages", len(ROWS)), ("replay_sample_job", 10)]
)
def test_published_features(run, name, size):
    amounts = {str(row["transaction_id"]): row["tx_amount"] for row in ROWS}
    messages = run(name)
    assert len(messages) == len({row.key for row in messages}) == size
    assert all(
        json.loads(value)["tx_amount"] == amounts[key] for key, value in messages
    )
