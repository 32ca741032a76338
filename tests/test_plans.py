"""Regression tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from tests.compare import get_query_plan
from txrisk.operators import arrivals, features
from txrisk.plans.catalog import QUERIES
from txrisk.session import session_defaults
from txrisk.sources.dataset import Dataset


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.fixture
def data(spark, sample_data):
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Dataset(spark, str(sample_data))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("calendar_features", 0),
        ("decode_messages", 0),
        ("request_field_errors", 0),
        ("model_disagreements", 0),
        ("feature_rule_audit", 0),
        ("clean_transactions", 1),
        ("calibration_bins", 1),
        ("recall_by_scenario", 1),
        ("feature_summary_by_label", 1),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs_or_joins(
    data, name, shuffles
):
    operators = get_plan_operators(QUERIES[name](data.spark, data.folder))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert not [op for op in operators if "Python" in op or "Join" in op]


def test_feature_table_uses_one_shuffle_sort_and_window_per_key(data):
    clean_df = data.read("card_transactions").filter("tx_amount BETWEEN 1 AND 10000")
    operators = get_plan_operators(features.build_feature_table(clean_df))
    assert list(map(operators.count, ("Scan", "Exchange", "Sort", "Window"))) == [
        1,
        2,
        2,
        2,
    ]
    assert not [op for op in operators if "Join" in op]


def test_scan_uses_predicate_pushdown_and_column_pruning(data):
    plan = get_query_plan(QUERIES["calibration_bins"](data.spark, data.folder))
    assert "GreaterThanOrEqual(ts," in plan and "LessThanOrEqual(ts," in plan
    assert "transaction_id" not in plan


def test_messages_are_parsed_once_with_one_fallback_parse_if_invalid(data):
    assert (
        get_query_plan(QUERIES["serving_feature_skew"](data.spark, data.folder)).count(
            "from_json"
        )
        == 2
    )


def test_small_arrival_batch_filters_stored_rows_with_broadcast_semi_join(data):
    incoming_df = arrivals.get_latest_valid_arrivals(data.read("tx_arrivals"))
    plan = get_query_plan(
        arrivals.detect_changes(data.read("card_transactions"), incoming_df)
    )
    assert "BroadcastHashJoin LeftSemi" in plan


def test_daily_rankings_apply_partial_top_k_before_shuffle(data):
    for name in ("daily_top_customer_alerts", "riskiest_terminals_daily"):
        assert (
            get_plan_operators(QUERIES[name](data.spark, data.folder)).count(
                "WindowGroupLimit"
            )
            == 2
        )
