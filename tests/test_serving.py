"""Tests that batch scoring accounts for every row and the pipeline resumes after a failure."""

import json
from math import inf, nan

import pytest

from tests import brute_force
from tests.compare import get_file_mtimes
from tests.rows import (
    NOON,
    MODEL_VERSIONS,
    make_event_json,
    make_feature_row,
    line,
    make_payment,
    random_payments,
    store,
    write_raw_file,
)
from txrisk.jobs import serving
from txrisk.schemas import EVENT_FIELDS, FEATURE_ROW_SCHEMA, REQUEST_SCHEMA
from txrisk.sources.topics import FolderTopic

ROWS = [
    make_feature_row(1, amount=200.0, fraud=1),
    make_feature_row(2, amount=100.0, fraud=1),
    make_feature_row(3, fraud=None),
    make_feature_row(4, amount=nan, fraud=1),
    make_feature_row(5, is_night=None, terminal_id_risk_1=inf),
]


@pytest.fixture
def features(tmp_path):
    return store(tmp_path / "features", ROWS, FEATURE_ROW_SCHEMA)


def read_columns(spark, path, *columns) -> list[tuple]:
    return sorted(spark.read.parquet(path).select(*columns).collect())


def test_every_row_is_scored_or_quarantined(spark, features, registry, tmp_path):
    output_path = str(tmp_path / "scores")
    quarantine_path = str(tmp_path / "unscored")
    for version, expected_prediction in ((3, 1.0), (None, 0.0)):
        serving.score_table(
            spark, features, registry, output_path, quarantine_path, version
        )
        scored_rows = read_columns(
            spark, output_path, "transaction_id", "tx_fraud", "prediction"
        )
        assert scored_rows == [(1, 1, 1.0), (2, 1, expected_prediction), (3, None, 0.0)]
        quarantined_rows = read_columns(
            spark, quarantine_path, "transaction_id", "bad_feature"
        )
        assert quarantined_rows == [(4, "tx_amount"), (5, "is_night")]


def test_scores_valid_requests_and_quarantines_invalid_with_reasons(
    spark, registry, tmp_path
):
    # Intentionally corrupted payload.
    invalid_body = make_event_json(ROWS[0], without=("ts",), is_night="0.5")
    bodies = [
        make_event_json(ROWS[0]),
        make_event_json(ROWS[1], tx_amount='"300"'),
        invalid_body,
        None,
    ]
    requests = [
        dict(zip(REQUEST_SCHEMA.names, (n, NOON, body)))
        for n, body in enumerate(bodies)
    ]
    source_path = store(tmp_path / "requests", requests, REQUEST_SCHEMA)
    output_path = str(tmp_path / "answers")
    quarantine_path = str(tmp_path / "refused")
    result = serving.score_requests(
        spark, source_path, registry, output_path, quarantine_path
    )
    assert result.n_predicted_fraud == 2
    assert read_columns(spark, output_path, "*") == [
        (0, True, 1, 1.0),
        (1, True, 2, 1.0),
        (2, False, None, None),
        (3, False, None, None),
    ]
    assert read_columns(
        spark, quarantine_path, "request_id", "request_body", "reason"
    ) == [
        (2, invalid_body, "missing ts, ill_typed is_night"),
        (3, None, "malformed"),
    ]


def test_known_frauds_are_replayed_as_requests(spark, features, registry, tmp_path):
    result = serving.check_known_frauds(
        spark, features, registry, str(tmp_path / "bodies")
    )
    responses = sorted(result.rows.drop("ts_text").collect())
    assert responses == [(1, True, 1.0), (2, True, 0.0), (4, False, None)]
    assert result.caught_pct == 50
    (_, body), _, _ = read_columns(
        spark, str(tmp_path / "bodies"), "request_id", "request_body"
    )
    assert json.loads(body) == json.loads(make_event_json(ROWS[0]))


def test_pipeline_reuses_completed_tables_and_rebuilds_partial_or_stale_tables(
    spark, registry, tmp_path, monkeypatch
):
    payments = random_payments(40, seed=1, days=10)
    payments = [
        row | {"tx_datetime": brute_force.truncate_to_second(row)} for row in payments
    ]
    raw_path = write_raw_file(tmp_path / "files", [line(row) for row in payments])
    run_dir = tmp_path / "run"

    def fail_after_partial_write(*_, **__):
        store(run_dir / "features", ROWS, FEATURE_ROW_SCHEMA)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(serving, "build_features", fail_after_partial_write)
        serving.files_to_scores(spark, raw_path, registry, str(run_dir))
    clean_mtimes = get_file_mtimes(run_dir / "clean")

    scores = sorted(
        serving.files_to_scores(spark, raw_path, registry, str(run_dir)).collect()
    )
    expected = brute_force.probabilities(
        brute_force.feature_table(payments), MODEL_VERSIONS[2]
    )
    assert [row.fraud_probability for row in scores] == pytest.approx(expected)
    assert get_file_mtimes(run_dir / "clean") == clean_mtimes

    completed_mtimes = get_file_mtimes(run_dir)
    assert (
        sorted(
            serving.files_to_scores(spark, raw_path, registry, str(run_dir)).collect()
        )
        == scores
    )
    assert get_file_mtimes(run_dir) == completed_mtimes

    write_raw_file(tmp_path / "files", [line(make_payment(1000))])
    assert (
        serving.files_to_scores(spark, raw_path, registry, str(run_dir)).count()
        == len(scores) + 1
    )


def test_publishes_every_row_keyed_by_transaction_id(spark, features, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    serving.publish_features(spark, features, topic)
    events_by_key = {
        key: json.loads(value) for key, value in topic.read(spark).collect()
    }
    assert {key: event["transaction_id"] for key, event in events_by_key.items()} == {
        str(tx_id): tx_id for tx_id in range(1, 6)
    }
    assert tuple(events_by_key["1"]) == EVENT_FIELDS


def test_replay_sample_is_deterministic_per_seed_and_appends(spark, features, tmp_path):
    large_table_path = store(
        tmp_path / "many",
        [make_feature_row(n) for n in range(100, 400)],
        FEATURE_ROW_SCHEMA,
    )

    def replay_and_read_keys(source_path: str, topic_name: str, seed: int) -> list[str]:
        sink = FolderTopic(str(tmp_path / topic_name))
        serving.replay_sample(spark, source_path, sink, seed=seed)
        return sorted(row.key for row in sink.read(spark).collect())

    first_keys = replay_and_read_keys(large_table_path, "a", seed=1)
    assert len(set(first_keys)) == len(first_keys) == 10
    assert (
        replay_and_read_keys(large_table_path, "b", seed=1)
        == first_keys
        != replay_and_read_keys(large_table_path, "c", seed=2)
    )
    assert replay_and_read_keys(features, "a", seed=1) == sorted(
        [*first_keys, *"12345"]
    )
