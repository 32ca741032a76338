"""Tests for event JSON serialization, parsing and validation.

The invalid payloads in this module are intentionally corrupted.
"""

import json
from math import inf, nan

import pytest

from tests.compare import assert_same_rows, collect_records
from tests.rows import (
    HOUR,
    NOON,
    SECOND,
    make_event_json,
    make_feature_row,
    make_df,
    make_training_rows,
    make_message,
)
from txrisk.operators import events
from txrisk.schemas import DELIVERED_MESSAGE_SCHEMA, EVENT_FIELDS, FEATURE_ROW_SCHEMA

ROW = make_feature_row(2**53 + 1)
EVENT = {name: ROW[name] for name in EVENT_FIELDS}

# (field, JSON literal, value parsed by the stream, value parsed by the prediction service)
JSON_LITERAL_CASES = [
    ("tx_amount", "12", 12.0, 12.0),
    ("tx_amount", "-1.5E2", -150.0, -150.0),
    ("tx_amount", '"12.5"', None, 12.5),
    ("tx_amount", '"NaN"', None, None),
    ("tx_amount", '"Infinity"', None, None),
    ("tx_amount", '"12d"', None, None),
    ("tx_amount", '""', None, None),
    ("tx_amount", '{"tx_amount": 1}', None, None),
    ("tx_amount", "[1, [2]]", None, None),
    ("is_night", "1.0", None, 1),
    ("is_night", "1e0", None, 1),
    ("is_night", '"1"', None, 1),
    ("is_night", "0.5", None, None),
    ("is_night", "2147483648", None, None),
    ("transaction_id", '"9007199254740993"', None, 2**53 + 1),
    ("transaction_id", "9223372036854775807", 2**63 - 1, 2**63 - 1),
    ("transaction_id", "9223372036854775808", None, None),
    ("ts", '"2022-11-28T12:00:00.250Z"', NOON + SECOND / 4, NOON + SECOND / 4),
    ("ts", '"2022-11-28 12:00:00+03:00"', NOON - 3 * HOUR, NOON - 3 * HOUR),
    ("ts", '"2022-11-28 24:00:00"', None, None),
    ("ts", '"2022-02-30 12:00:00"', None, None),
    ("ts", "1669636800", None, None),
]


def decode(spark, payloads, as_requests=False) -> list[dict]:
    messages_df = make_df(
        spark,
        [make_message(*pair) for pair in enumerate(payloads)],
        DELIVERED_MESSAGE_SCHEMA,
    )
    requests_df = messages_df.withColumnRenamed("msg_value", "request_body")
    decoded_df = (
        events.decode_requests(requests_df)
        if as_requests
        else events.decode_messages(messages_df)
    )
    return collect_records(
        decoded_df.orderBy("message_id").select(*EVENT_FIELDS, "valid", "faults")
    )


def expected_event(overrides: dict, *errors: tuple[str | None, str]) -> dict:
    error_records = [{"field_name": name, "error_kind": kind} for name, kind in errors]
    return EVENT | overrides | {"valid": not errors, "faults": error_records or None}


@pytest.mark.parametrize("as_requests", [False, True])
def test_type_mismatch_nulls_only_the_invalid_field(spark, as_requests):
    payloads, expected = [], []
    for name, literal, stream_value, service_value in JSON_LITERAL_CASES:
        value = service_value if as_requests else stream_value
        errors = [(name, "ill_typed")] if value is None else []
        payloads.append(make_event_json(ROW, **{name: literal}))
        expected.append(expected_event({name: value}, *errors))
    assert decode(spark, payloads, as_requests) == expected


@pytest.mark.parametrize("as_requests", [False, True])
def test_truncated_or_non_object_json_is_malformed(spark, as_requests):
    full_payload = make_event_json(ROW, is_night='"no"', extra='{"a": [1, "}"]}')
    non_objects = [
        None,
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{make_event_json(ROW)}]",
        "{bad",
    ]
    payloads = non_objects + [
        full_payload[:length] for length in range(len(full_payload))
    ]
    malformed = expected_event(dict.fromkeys(EVENT_FIELDS), (None, "malformed"))
    assert decode(spark, payloads, as_requests) == [malformed] * len(payloads)


def test_absent_null_and_wrong_case_fields_are_reported_missing_in_schema_order(spark):
    payload = make_event_json(
        ROW, without=("tx_fraud", "tx_amount"), TX_AMOUNT="5.0", ts="null"
    )
    missing_fields = ("ts", "tx_amount", "tx_fraud")
    expected = expected_event(
        dict.fromkeys(missing_fields), *[(name, "missing") for name in missing_fields]
    )
    assert decode(spark, [payload]) == [expected]


def test_decoding_ignores_field_order_whitespace_and_extra_fields(spark):
    extra_fields = {
        "note": "ü" * 20_000,
        "inner": {"tx_amount": "x"},
        "_fault": "none",
        "valid": False,
    }
    reordered_json = json.dumps(
        extra_fields | dict(reversed(EVENT.items())), default=str, indent=2
    )
    assert decode(spark, [f"\n {reordered_json}\t"]) == [expected_event({})]


def test_message_round_trip_preserves_values(spark):
    rows = [*make_training_rows(50, 1, NOON, days=3), ROW | {"tx_amount": 5e-324}]
    messages_df = events.to_messages(make_df(spark, rows, FEATURE_ROW_SCHEMA)).toDF(
        "key", "msg_value"
    )
    decoded_df = (
        events.decode_messages(messages_df).filter("valid").select("key", *EVENT_FIELDS)
    )
    expected = [
        {"key": str(row["transaction_id"])} | {name: row[name] for name in EVENT_FIELDS}
        for row in rows
    ]
    assert_same_rows(decoded_df, expected, tolerance=0)


def test_encoding_omits_nulls_and_quotes_non_finite_numbers(spark):
    special_values = {"tx_amount": nan, "terminal_id_risk_1": -inf, "tx_fraud": None}
    (message,) = events.to_messages(
        make_df(spark, [ROW | special_values], FEATURE_ROW_SCHEMA)
    ).collect()
    payload = json.loads(message.value)
    assert tuple(payload) == EVENT_FIELDS[:-1]
    assert payload["ts"] == "2022-11-28T12:00:00.000Z"
    assert (payload["tx_amount"], payload["terminal_id_risk_1"]) == ("NaN", "-Infinity")
