"""Edge-case tests for report queries, using small inputs and hand-calculated expected results."""

from datetime import date
from math import exp, inf, nan, sqrt

import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    HOUR,
    NOON,
    SECOND,
    arrival,
    make_event_json,
    make_feature_row,
    line,
    make_message,
    make_payment,
    store,
    model_version_rows,
)
from txrisk.plans.catalog import QUERIES
from txrisk.settings import TEST_PERIOD
from txrisk.sources.dataset import TABLE_SCHEMAS

TODAY = date(2022, 11, 28)
YESTERDAY = date(2022, 11, 27)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: list[dict]):
        for table, rows in ({"model_versions": model_version_rows()} | tables).items():
            store(tmp_path / f"{table}.parquet", rows, TABLE_SCHEMAS[table])
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def assert_rows(actual_df, *expected: tuple) -> None:
    assert_same_rows(
        actual_df, [dict(zip(actual_df.columns, row, strict=True)) for row in expected]
    )


def sigmoid(margin: float) -> float:
    return 1 / (1 + exp(-margin))


def result(result_id: int, transaction_id: int | str, published_at=NOON) -> dict:
    payload = f'{{"transaction_id": {transaction_id}}}'
    return {"result_id": result_id, "published_at": published_at, "msg_value": payload}


def test_cleaning_report_counts_first_failed_rule_and_duplicates_on_their_own_date(run):
    rows = [
        make_payment(1, NOON - DAY),
        make_payment(1),
        make_payment(2, amount=nan, customer=0),
        make_payment(3, amount=0.0, customer=0),
        make_payment(4, customer=0),
        make_payment(5, None),
    ]
    assert_rows(
        run("cleaning_report", card_transactions=rows),
        (YESTERDAY, 1, 0, 0, 0, 0, 1),
        (TODAY, 4, 1, 1, 1, 1, 0),
        (None, 1, 1, 0, 0, 0, 0),
    )


def test_duplicates_conflict_on_null_or_subsecond_difference_but_not_nan_or_signed_zero(
    run,
):
    rows = [
        *[make_payment(1, amount=nan)] * 2,
        *[make_payment(2, amount=zero) for zero in (0.0, -0.0)],
        *[
            make_payment(3),
            make_payment(3),
            make_payment(3, NOON + SECOND / 2, terminal=None),
        ],
        *[make_payment(None), make_payment(None), make_payment(4)],
    ]
    assert_rows(
        run("duplicate_id_conflicts", card_transactions=rows),
        (1, 2, 1, ""),
        (2, 2, 1, ""),
        (3, 3, 2, "tx_datetime,terminal_id"),
    )


def test_file_time_range_covers_only_valid_lines(run):
    rows = [
        make_payment(1),
        make_payment(1, NOON + HOUR),
        make_payment(2, NOON - DAY, amount=0.0),
    ]
    raw_lines = [
        ("a", "# note"),
        *[("a", line(row)) for row in rows],
        ("b", "?"),
        ("c", ""),
    ]
    line_records = [
        {"line_id": n, "file_name": name, "line_no": n, "line_text": text}
        for n, (name, text) in enumerate(raw_lines)
    ]
    assert_rows(
        run("file_quality_report", tx_file_lines=line_records),
        ("a", 3, 0, 1, 0, 2, NOON, NOON + HOUR),
        ("b", 1, 1, 0, 0, 0, None, None),
    )


def test_prior_fraud_is_predictive_only_after_label_delay(run):
    rows = [
        make_payment(1, NOON - 3 * DAY, fraud=1),
        make_payment(2, fraud=1),
        make_payment(3, terminal=2),
    ]
    assert_rows(
        run("label_delay_tradeoff", card_transactions=rows),
        (1, 3, 2, 0.75),
        *[(delay, 3, 2, 0.5) for delay in (3, 7, 14)],
    )


def test_delay_counts_include_boundary_hours_and_later_rows_in_current_hour(run):
    rows = [
        make_payment(hours_ago, NOON - hours_ago * HOUR, fraud=1)
        for hours_ago in (168, 169, 192, 193, 888, 889)
    ]
    counts_df = run(
        "terminal_delay_counts",
        card_transactions=[
            *rows,
            make_payment(1),
            make_payment(2, NOON + HOUR - SECOND),
        ],
    )
    assert_rows(
        counts_df.filter("transaction_id = 1"), (1, 1, 463_788, 3, 1, 5, 3, 6, 4, 7, 5)
    )


def test_column_profile_excludes_nan_from_distinct_and_non_positive_counts(run):
    amounts = [0.0, -0.0, nan, None]
    rows = [
        make_payment(1, NOON + n * SECOND / 9, amount=amount)
        for n, amount in enumerate(amounts)
    ]
    profile_df = run("column_quality_profile", card_transactions=rows)
    assert profile_df.count() == 9
    assert_rows(
        profile_df.filter("column_name IN ('tx_amount', 'tx_datetime')"),
        ("tx_amount", 4, 1, 1, 2, 1),
        ("tx_datetime", 4, 0, 0, 0, 4),
    )


def test_daily_percentages_are_based_on_cleaned_rows(run):
    rows = [
        make_payment(1),
        make_payment(1),
        make_payment(2, customer=2),
        make_payment(3),
        make_payment(4, fraud=1),
    ]
    assert_rows(
        run(
            "daily_fraud_summary",
            card_transactions=[*rows, make_payment(5, NOON - 12.5 * HOUR)],
        ),
        (TODAY, 0, 0, 3, 30.0, 2, 1, 75.0),
        (TODAY, 1, 1, 1, 10.0, 1, 1, 25.0),
        (YESTERDAY, 0, 0, 1, 10.0, 1, 1, 100.0),
    )


def test_riskiest_terminals_use_8_to_14_day_lookback_and_break_ties_by_volume(run):
    frauds = [(7, 1), (8, 2), (14, 3), (14, 3), (15, 4), (9, 5)]
    rows = [
        make_payment(n, NOON - days_ago * DAY, terminal=terminal_id, fraud=1)
        for n, (days_ago, terminal_id) in enumerate(frauds)
    ]
    rows += [make_payment(10, NOON - 9 * DAY, terminal=6), make_payment(11, terminal=7)]
    assert_rows(
        run("riskiest_terminals_daily", card_transactions=rows).filter(
            f"tx_date = '{TODAY}'"
        ),
        (TODAY, 1, 3, 2, 2, 1.0),
        (TODAY, 2, 2, 1, 1, 1.0),
        (TODAY, 3, 5, 1, 1, 1.0),
    )


def test_label_delay_uses_first_valid_correction_and_rounds_down(run):
    arrivals = [
        arrival(1, make_payment(1), NOON),
        arrival(2, make_payment(1, fraud=1, amount=0.0), NOON),
        arrival(3, make_payment(1, fraud=1), NOON + 2 * DAY - SECOND),
        arrival(4, make_payment(1, fraud=1), NOON + 9 * DAY),
        arrival(5, make_payment(2), NOON - SECOND),
    ]
    history = [make_payment(1), make_payment(2, fraud=1)]
    assert_rows(
        run("label_delay_profile", card_transactions=history, tx_arrivals=arrivals),
        (-1, 1, 0, 50.0),
        (1, 1, 1, 100.0),
    )


def test_hot_terminal_threshold_is_one_percent_per_traffic_category(run):
    rows = (
        [make_payment(1)] * 296
        + [make_payment(1, terminal=2)] * 3
        + [make_payment(1, terminal=3, fraud=1)]
    )
    assert_rows(
        run(
            "approx_hot_terminals",
            card_transactions=[*rows, make_payment(1, terminal=None)],
        ),
        ("all", 1, 296, 300),
        ("all", 2, 3, 300),
        ("fraud", 3, 1, 1),
    )


def test_feature_summary_uses_finite_values_and_requires_two_for_stddev(run):
    cases = [(1.0, 0), (3.0, 0), (inf, 0), (None, 0), (5.0, 1), (nan, 1), (9.0, None)]
    rows = [
        make_feature_row(n, amount=amount, fraud=fraud)
        for n, (amount, fraud) in enumerate(cases)
    ]
    assert_rows(
        run("feature_summary_by_label", feature_rows=rows).filter(
            "feature_name = 'tx_amount'"
        ),
        ("tx_amount", 0, 2, 2, 1.0, 3.0, 2.0, sqrt(2)),
        ("tx_amount", 1, 1, 1, 5.0, 5.0, 5.0, None),
    )


def test_feature_audit_lists_all_violations_unless_feature_is_missing(run):
    rows = [
        make_feature_row(1, NOON - 5 * HOUR, terminal_id_risk_1=1.0),
        make_feature_row(2, NOON - DAY - 5 * HOUR - SECOND),
        make_feature_row(3, amount=inf, is_night=1),
        make_feature_row(
            4, customer_id_nb_tx_1=0, terminal_id_nb_tx_7=2, terminal_id_risk_30=-1.0
        ),
    ]
    assert_rows(
        run("feature_rule_audit", feature_rows=rows),
        *[(2, "weekend"), (2, "night"), (3, "missing")],
        *[(4, "customer_counts"), (4, "terminal_counts"), (4, "risk_range")],
    )


def test_threshold_is_exclusive_and_period_end_is_inclusive(run):
    rows = [
        make_feature_row(1, TEST_PERIOD.end, amount=128.0, fraud=1),
        make_feature_row(2, amount=160.0),
        make_feature_row(3, TEST_PERIOD.end + SECOND, amount=999.0, fraud=1),
    ]
    sweep_df = run("threshold_sweep", feature_rows=rows).filter("model_version = 2")
    assert_rows(
        sweep_df.filter("threshold_pct IN (49, 50, 73, 74)"),
        (2, 49, 1, 1, 100.0, 100.0, 50.0),
        (2, 50, 0, 1, 0.0, 100.0, 0.0),
        (2, 73, 0, 1, 0.0, 100.0, 0.0),
        (2, 74, 0, 0, 0.0, 0.0, None),
    )


def test_calibration_bins_include_lower_bound_and_last_bin_includes_one(run):
    rows = [
        make_feature_row(n, amount=amount, fraud=n % 2)
        for n, amount in enumerate([128.0, 128.0, 1e6])
    ]
    assert_rows(
        run("calibration_bins", feature_rows=rows).filter("model_version = 2"),
        (2, 5, 2, 0.5, 0.5, 0.25),
        (2, 9, 1, 1.0, 0.0, 1.0),
    )


def test_weekly_recall_window_spans_seven_calendar_days_not_seven_rows(run):
    rows = [
        make_feature_row(1, NOON - 7 * DAY, amount=500.0, fraud=1),
        make_feature_row(2, NOON - DAY, fraud=1),
        make_feature_row(3, NOON - DAY, amount=500.0),
        make_feature_row(4),
    ]
    assert_rows(
        run("daily_model_metrics", feature_rows=rows).filter("model_version = 2"),
        (2, date(2022, 11, 21), 1, 1, 1, 100.0, None, 100.0),
        (2, YESTERDAY, 2, 1, 1, 0.0, 0.0, 50.0),
        (2, TODAY, 1, 0, 0, None, None, 0.0),
    )


def test_recall_keeps_null_scenario_group_and_counts_zero_margin_as_false_negative(run):
    rows = [
        make_feature_row(1, amount=128.0, fraud=1),
        make_feature_row(2, amount=129.0, fraud=1),
        make_feature_row(3, fraud=1, tx_fraud_scenario=None),
        make_feature_row(4, amount=500.0),
    ]
    assert_rows(
        run("recall_by_scenario", feature_rows=rows).filter("model_version = 2"),
        (2, 1, 2, 1, 50.0, 129.0, 128.0),
        (2, None, 1, 0, 0.0, 0.0, 10.0),
    )


def test_disagreements_report_flagging_model_and_correct_model(run):
    rows = [
        make_feature_row(1, amount=128.0),
        make_feature_row(2, amount=64.0, fraud=None, terminal_id_risk_7=1.5),
        make_feature_row(3, amount=64.0),
        make_feature_row(4, amount=129.0),
    ]
    assert_rows(
        run("model_disagreements", feature_rows=rows),
        (1, 0, 0.5, sigmoid(4), "latest", "staging"),
        (2, None, sigmoid(1), 0.5, "staging", None),
    )


def test_customer_alerts_break_ties_by_id_and_count_any_same_day_fraud(run):
    rows = [
        make_feature_row(n, amount=160.0, fraud=None, customer_id=n)
        for n in range(1, 23)
    ]
    rows.append(make_feature_row(99, fraud=1, customer_id=2))
    assert_rows(
        run("daily_top_customer_alerts", feature_rows=rows),
        *[(TODAY, n, n, 1.0, int(n == 2), (n > 1) / n) for n in range(1, 21)],
    )


def test_metric_history_uses_latest_finite_value_and_case_sensitive_names(run):
    logged_metrics = [
        ("a", "ROC", 0.25),
        ("a", "ROC", 0.5),
        ("b", "ROC", 0.75),
        ("b", "ROC", nan),
    ]
    metric_rows = [
        dict(
            zip(
                TABLE_SCHEMAS["run_metrics"].names,
                (n, run_id, "train", name, value, NOON),
            )
        )
        for n, (run_id, name, value) in enumerate([*logged_metrics, ("b", "roc", 1.0)])
    ]
    assert_rows(
        run("metric_history", run_metrics=metric_rows),
        ("train", "a", "ROC", 0.5, NOON, None),
        ("train", "b", "ROC", 0.75, NOON, 0.25),
        ("train", "b", "roc", 1.0, NOON, None),
    )


def test_request_on_interval_boundary_counts_in_next_scrape(run):
    fraud_body = make_event_json(make_feature_row(1), tx_amount='"500"')
    timed_bodies = [
        (0, fraud_body),
        (29.9, "{"),
        (30, fraud_body),
        (95, make_event_json(make_feature_row(2))),
    ]
    requests = [
        {"request_id": n, "received_at": NOON + seconds * SECOND, "request_body": body}
        for n, (seconds, body) in enumerate(timed_bodies)
    ]
    assert_rows(
        run("fraud_counter_scrapes", predict_requests=requests),
        (NOON + 30 * SECOND, 2, 1, 1, 1),
        (NOON + 60 * SECOND, 1, 0, 1, 2),
        (NOON + 120 * SECOND, 1, 0, 0, 2),
    )


def test_integral_float_ids_keep_precision_and_fractional_ids_are_rejected(run):
    id_literals = ["9007199254740993.0", "5000000000.0000001", "7e2"]
    requests = [
        {
            "request_id": n,
            "request_body": make_event_json(
                make_feature_row(1), transaction_id=id_literal
            ),
        }
        for n, id_literal in enumerate(id_literals)
    ]
    assert_rows(
        run("score_requests_job", predict_requests=requests),
        (0, True, 2**53 + 1, 0.0),
        (1, False, None, None),
        (2, True, 700, 0.0),
    )


def test_delivery_audit_compares_valid_messages_within_each_shard(run):
    messages = [
        make_message(
            1, make_event_json(make_feature_row(2, NOON + DAY), without=("tx_amount",))
        ),
        make_message(2, make_feature_row(1)),
        make_message(3, make_feature_row(2, NOON - 2.5 * SECOND), msg_key="02"),
        make_message(4, make_feature_row(1), msg_key=None),
        make_message(5, make_feature_row(1, NOON - DAY), msg_shard=1),
    ]
    assert_rows(
        run("message_delivery_audit", scoring_messages=messages),
        (0, 4, 1, 1, 2, 1, 2),
        (1, 1, 0, 0, 0, 0, 0),
    )


def test_offset_gaps_are_reported_only_between_messages_in_same_shard(run):
    messages = [make_message(n, None) for n in (5, 6, 8, 12)] + [
        make_message(10, None, msg_shard=1)
    ]
    assert_rows(
        run("lost_offset_ranges", scoring_messages=messages),
        (0, 7, 7, 1, NOON + 6 * SECOND, NOON + 8 * SECOND),
        (0, 9, 11, 3, NOON + 8 * SECOND, NOON + 12 * SECOND),
    )


def test_reconciliation_matches_unquarantined_messages_first_and_assigns_surplus_to_last(
    run,
):
    transaction_ids = [1, 1, 2, 2, 3, 3]
    messages = [
        make_message(n, make_feature_row(tx_id))
        for n, tx_id in enumerate(transaction_ids)
    ] + [make_message(6, "{")]
    results = [result(n, tx_id) for n, tx_id in enumerate([1, 2, 3, 3, 3, 9, '"1"'])]
    quarantine_rows = [
        {"quarantine_id": n, "message_id": message_id}
        for n, message_id in enumerate([0, None, 77])
    ]
    tables = {"scoring_results": results, "scoring_quarantine": quarantine_rows}
    assert_rows(
        run("scoring_reconciliation", scoring_messages=messages, **tables),
        ("no_outcome", 3, 2, 0, 0),
        ("several_outcomes", 5, 3, 2, 0),
        ("no_outcome", 6, None, 0, 0),
        ("stray_result", 5, 9, None, None),
        ("stray_result", 6, None, None, None),
        *[("stray_quarantine", n, None, None, None) for n in (1, 2)],
    )


def test_result_on_hour_boundary_counts_as_backlog_and_negative_lag_is_clamped_to_zero(
    run,
):
    messages = [
        make_message(n, make_feature_row(n), arrived_at=NOON) for n in range(1, 5)
    ]
    messages.append(make_message(5, make_feature_row(5), arrived_at=NOON + HOUR))
    lags = [(1, -HOUR), (2, 0.0019 * SECOND), (3, HOUR), (3, DAY), (9, SECOND)]
    results = [result(n, tx_id, NOON + lag) for n, (tx_id, lag) in enumerate(lags)]
    assert_rows(
        run("scoring_lag_profile", scoring_messages=messages, scoring_results=results),
        (NOON, 4, 1, 1, 3_600_000, 3_600_000, 1),
        (NOON + HOUR, 1, 1, None, None, None, 0),
    )
