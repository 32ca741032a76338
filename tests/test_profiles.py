"""Tests for approximation error bounds and for statistics on constant or missing values."""

import random
from bisect import bisect_left, bisect_right
from math import inf, nan

import pytest

from tests.rows import (
    DAY,
    NOON,
    make_feature_row,
    make_df,
    make_training_rows,
    make_payment,
)
from txrisk.operators import feature_stats, traffic
from txrisk.schemas import FEATURE_ROW_SCHEMA
from txrisk.settings import Period


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(0)
    amounts = {
        0: sorted(round(rng.lognormvariate(4, 1), 2) for _ in range(30_000)),
        1: [5.0],
    }
    rows = [
        make_payment(1, amount=value, fraud=label)
        for label in amounts
        for value in amounts[label]
    ]
    invalid_rows = [make_payment(1, amount=value) for value in (None, nan, inf, 0.0)]
    rng.shuffle(rows)
    payments_df = make_df(
        spark,
        [*rows, *invalid_rows, make_payment(1, None), make_payment(1, fraud=None)],
    )
    estimates = traffic.estimate_amount_quantiles(payments_df).collect()
    assert len(estimates) == 6
    for _, label, pct, n_rows, amount in estimates:
        group = amounts[label]
        min_rank = bisect_left(group, amount) + 1
        max_rank = bisect_right(group, amount)
        tolerance = 0.001 * n_rows + 1
        assert n_rows == len(group) and min_rank <= max_rank
        assert min_rank - tolerance <= n_rows * pct / 100 <= max_rank + tolerance


def test_active_counts_are_within_tolerance_for_each_date_with_data(spark):
    rng = random.Random(1)
    rows = [
        make_payment(
            1, NOON + day * DAY, rng.randrange(-50, 40_000), rng.randrange(-5, 300)
        )
        for day in (0, 1, 6, 7, 29, 30)
        for _ in range(5000)
    ]
    rows.append(make_payment(1, NOON + 90 * DAY, customer=0, terminal=None))
    estimates = traffic.estimate_active_counts(
        make_df(spark, [*rows, make_payment(1, None)])
    ).collect()
    assert len(estimates) == 7 * 3
    for date, days, n_customers, n_terminals in estimates:
        window_rows = [
            row for row in rows if 0 <= (date - row["tx_datetime"].date()).days < days
        ]
        customer_ids = {
            row["customer_id"] for row in window_rows if row["customer_id"] > 0
        }
        terminal_ids = {row["terminal_id"] for row in window_rows} - {None}
        assert (n_customers, n_terminals) == pytest.approx(
            (len(customer_ids), len(terminal_ids)), rel=0.03
        )


def test_constant_feature_has_null_correlation_and_mean_shift(spark):
    rows = [
        row | {"terminal_id_risk_1": 0.1}
        for row in make_training_rows(300, 2, NOON, days=7)
    ]
    features_df = make_df(spark, rows, FEATURE_ROW_SCHEMA)
    correlations = feature_stats.compute_correlations(features_df).collect()
    assert len(correlations) == 120
    assert all(
        (value is None) == ("terminal_id_risk_1" in names)
        for *names, value in correlations
    )
    skew_df = feature_stats.compute_serving_skew(
        features_df, make_df(spark, [make_feature_row(1)], FEATURE_ROW_SCHEMA)
    )
    null_shift_df = skew_df.filter("mean_shift IS NULL").select(
        "feature_name", "outside_pct"
    )
    assert null_shift_df.collect() == [("terminal_id_risk_1", 100.0)]


def test_drift_is_detected_only_for_changed_feature(spark):
    baseline_rows = make_training_rows(300, 3, NOON, days=5)
    drifted_rows = [
        row | {"ts": row["ts"] + 7 * DAY, "tx_amount": 999.0} for row in baseline_rows
    ]
    features_df = make_df(spark, baseline_rows + drifted_rows, FEATURE_ROW_SCHEMA)
    drift_df = feature_stats.compute_weekly_drift(
        features_df, Period.of(NOON, NOON + 5 * DAY)
    )
    psi_by_feature = {row.feature_name: row.psi for row in drift_df.collect()}
    assert psi_by_feature.pop("tx_amount") > 1
    assert list(psi_by_feature.values()) == [0.0] * 14
