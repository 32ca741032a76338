"""Tests that every feature computation path matches the brute-force reference implementation."""

import random
from math import inf

import pytest

from tests import brute_force
from tests.compare import assert_same_rows, collect_records
from tests.rows import (
    DAY,
    HOUR,
    NOON,
    SECOND,
    arrival,
    make_df,
    make_payment,
    random_payments,
)
from txrisk import skew
from txrisk.operators import lookup
from txrisk.operators.features import customer_snapshot, build_feature_table, with_ts
from txrisk.schemas import ARRIVAL_SCHEMA
from txrisk.settings import FEATURE_WINDOWS, FeatureWindows, utc

HISTORY_COLUMNS = [*FEATURE_WINDOWS.customer_columns, *FEATURE_WINDOWS.terminal_columns]


def assert_features_match_brute_force(spark, rows, windows=FEATURE_WINDOWS):
    actual_df = build_feature_table(make_df(spark, rows), windows)
    assert_same_rows(
        actual_df, brute_force.feature_table(rows, windows), tolerance=1e-13
    )


def get_first_row_features(spark, rows) -> dict:
    (row,) = collect_records(
        build_feature_table(make_df(spark, rows)).filter("transaction_id = 1")
    )
    return row


def test_customer_window_bounds_are_inclusive_at_second_precision(spark):
    row = get_first_row_features(
        spark,
        [
            make_payment(1, NOON + SECOND / 2, amount=1.0),
            make_payment(2, NOON + SECOND * 0.9, amount=2.0),
            make_payment(3, NOON - DAY, amount=6.0),
            make_payment(4, NOON - DAY - SECOND / 10, amount=11.0),
            make_payment(5, NOON + SECOND, amount=1000.0),
            make_payment(6, NOON, customer=2, amount=1000.0),
        ],
    )
    assert (row["customer_id_nb_tx_1"], row["customer_id_avg_amount_1"]) == (3, 3.0)
    assert (row["customer_id_nb_tx_7"], row["customer_id_avg_amount_7"]) == (4, 5.0)


def test_terminal_risk_excludes_labels_from_last_168_clock_hours(spark):
    row = get_first_row_features(
        spark,
        [
            make_payment(1, NOON + HOUR - SECOND, fraud=1),
            make_payment(2, NOON - 168 * HOUR, fraud=1),
            make_payment(3, NOON - 168 * HOUR - SECOND, fraud=0),
            make_payment(4, NOON - 192 * HOUR, fraud=1),
            make_payment(5, NOON - 192 * HOUR - SECOND, fraud=1),
        ],
    )
    assert (row["terminal_id_nb_tx_1"], row["terminal_id_risk_1"]) == (2, 1 / 2)
    assert (row["terminal_id_nb_tx_7"], row["terminal_id_risk_7"]) == (3, 2 / 3)


def test_features_match_reference_without_skew(spark):
    assert_features_match_brute_force(spark, random_payments(500, seed=1))


@pytest.mark.parametrize(
    "windows", [FEATURE_WINDOWS, FeatureWindows((14, 2), label_delay_days=0)]
)
def test_features_match_reference_with_hot_keys(spark, as_if_large, windows):
    same_second_rows = [
        make_payment(tx_id, NOON - 9 * DAY, fraud=tx_id % 2)
        for tx_id in range(900, 1000)
    ]
    rng = random.Random(0)
    random_time_rows = [
        make_payment(n, NOON - rng.randrange(40 * 96) * HOUR / 4)
        for n in range(1000, 1200)
    ]
    assert_features_match_brute_force(
        spark,
        random_payments(300, seed=2) + same_second_rows + random_time_rows,
        windows,
    )


def test_features_match_reference_when_hot_keys_exceed_limit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BUSY_KEYS", 2)
    assert_features_match_brute_force(spark, random_payments(500, seed=3))


def test_extreme_amount_affects_only_windows_containing_it(spark):
    outliers = [
        make_payment(1000 + customer_id, NOON - 45 * DAY, customer_id, amount=amount)
        for customer_id, amount in enumerate(
            [1.7e308, inf, 1e-12, 5e-324, 2.0**60 - 128], 1
        )
    ]
    assert_features_match_brute_force(spark, random_payments(200, seed=4) + outliers)


def test_snapshot_includes_inactive_customers_and_excludes_future_customers(spark):
    rows = [
        make_payment(1, NOON - 7 * DAY),
        make_payment(2, NOON + SECOND),
        make_payment(3, NOON + DAY, 2),
    ]
    snapshot_df = customer_snapshot(with_ts(make_df(spark, rows)), utc(NOON))
    features = brute_force.customer_features(make_payment(0), rows)
    assert collect_records(snapshot_df) == [
        {"customer_id": 1, "last_ts": NOON - 7 * DAY, **features}
    ]
    assert features["customer_id_avg_amount_1"] is None


def test_history_lookup_excludes_arrivals_from_aggregates(spark):
    history = random_payments(300, seed=5)
    lookup_rows = [
        *random_payments(40, seed=6, days=8),
        make_payment(None, NOON, 77, 77, amount=None),
    ]
    null_key_rows = [
        make_payment(1, None),
        make_payment(1, customer=None),
        make_payment(1, terminal=None),
    ]
    arrivals = [
        arrival(arrival_id, row)
        for arrival_id, row in enumerate(lookup_rows + lookup_rows[:5] + null_key_rows)
    ]
    actual_df = lookup.features_from_history(
        make_df(spark, arrivals, ARRIVAL_SCHEMA), make_df(spark, history)
    )
    expected = [
        {"arrival_id": row["arrival_id"], "ts": brute_force.truncate_to_second(row)}
        | brute_force.history_features(row, history)
        for row in arrivals[: -len(null_key_rows)]
    ]
    assert_same_rows(actual_df, expected)


def test_features_on_arrival_exclude_later_arrivals_regardless_of_event_time(spark):
    history = random_payments(100, seed=7)
    new_rows = random_payments(150, seed=8, first_id=1000)
    arrival_ids = random.Random(0).sample(range(150), 150)
    arrivals = [
        arrival(arrival_id, row, NOON + arrival_id % 4 * DAY)
        for arrival_id, row in zip(arrival_ids, new_rows)
    ]
    actual_df = lookup.features_on_arrival(
        make_df(spark, arrivals, ARRIVAL_SCHEMA), make_df(spark, history)
    )
    arrivals.sort(key=lambda row: (row["arrived_at"], row["arrival_id"]))
    expected = [
        {
            "arrival_id": row["arrival_id"],
            **brute_force.history_features(row, history + arrivals[:position]),
        }
        for position, row in enumerate(arrivals, 1)
    ]
    assert_same_rows(actual_df.select("arrival_id", *HISTORY_COLUMNS), expected)
