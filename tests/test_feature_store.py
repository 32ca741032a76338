"""Tests that feature table builds, backfills and incremental refreshes match a full rebuild."""

from datetime import date

import pytest

from tests import brute_force
from tests.compare import (
    assert_same_rows,
    get_file_mtimes,
    get_query_plan,
    collect_records,
)
from tests.rows import (
    DAY,
    NOON,
    arrival,
    make_feature_row,
    make_payment,
    random_payments,
    store,
)
from txrisk.jobs import feature_store
from txrisk.operators import arrivals
from txrisk.schemas import ARRIVAL_SCHEMA, FEATURE_ROW_SCHEMA
from txrisk.session import session_defaults
from txrisk.settings import FeatureWindows
from txrisk.sources import parquet
from txrisk.sources.tables import read_table

FIRST = date(2022, 11, 20)
LAST = date(2022, 11, 22)


def expected_feature_rows(clean_rows: list[dict]) -> list[dict]:
    return [
        row | {"tx_date": row["ts"].date()}
        for row in brute_force.feature_table(clean_rows)
    ]


def test_build_overwrites_table_and_leaves_no_checkpoint_files(spark, tmp_path):
    rows = random_payments(60, seed=1, days=12)
    table_path = store(tmp_path / "table", [make_payment(99)])
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_file_mtimes(checkpoint_dir)
    feature_store.build_features(spark, store(tmp_path / "in", rows + rows), table_path)
    assert_same_rows(read_table(spark, table_path), expected_feature_rows(rows))
    assert get_file_mtimes(checkpoint_dir) == mtimes_before


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    old_rows = random_payments(250, seed=2)
    table_path = str(tmp_path / "table")
    feature_store.build_features(spark, store(tmp_path / "old", old_rows), table_path)
    other_partition_mtimes = get_file_mtimes(f"{table_path}/tx_date=2022-11-23")

    new_rows = [
        row | {"tx_amount": 5.0}
        for row in old_rows
        if row["tx_datetime"].date() != LAST
    ]
    # Deduplication keeps the earlier record, which falls outside every lookback window.
    early = make_payment(999, NOON - 200 * DAY)
    late = make_payment(999, NOON - 7 * DAY)
    source_path = store(tmp_path / "new", [*new_rows, early, late])
    in_range = [
        row
        for row in expected_feature_rows([*new_rows, early])
        if FIRST <= row["tx_date"] <= LAST
    ]
    out_of_range = [
        row
        for row in expected_feature_rows(old_rows)
        if not FIRST <= row["tx_date"] <= LAST
    ]
    assert len(new_rows) < len(old_rows)
    for _ in range(2):
        assert_same_rows(
            feature_store.backfill_features(
                spark, source_path, table_path, FIRST, LAST
            ),
            in_range,
        )
        assert_same_rows(spark.read.parquet(table_path), in_range + out_of_range)
    assert get_file_mtimes(f"{table_path}/tx_date=2022-11-23") == other_partition_mtimes

    for mismatched_windows in (
        FeatureWindows((3,)),
        FeatureWindows(label_delay_days=1),
    ):
        with pytest.raises(ValueError, match="cannot be mixed"):
            feature_store.backfill_features(
                spark, source_path, table_path, FIRST, LAST, mismatched_windows
            )
        with pytest.raises(ValueError, match="cannot be mixed"):
            feature_store.refresh_features(
                spark, source_path, table_path, mismatched_windows
            )


def test_refresh_recomputes_rows_affected_by_old_and_new_values(spark, tmp_path):
    isolated_payment = make_payment(500, customer=50, terminal=50)
    history = [*random_payments(200, seed=3), isolated_payment]
    table_path = str(tmp_path / "table")
    feature_store.build_features(
        spark, store(tmp_path / "history", history), table_path
    )
    corrections = [
        history[0]
        | {"tx_datetime": NOON - 40 * DAY, "customer_id": 3, "terminal_id": 4},
        history[1] | {"tx_fraud": 1 - history[1]["tx_fraud"]},
        history[2],
        isolated_payment | {"tx_fraud_scenario": 4},
        make_payment(1000, NOON - 20 * DAY, customer=2, terminal=60),
    ]
    arrivals_path = store(
        tmp_path / "feed",
        [arrival(*pair) for pair in enumerate(corrections)],
        ARRIVAL_SCHEMA,
    )
    merged_by_id = {row["transaction_id"]: row for row in history + corrections}

    changed_rows = collect_records(
        feature_store.refresh_features(spark, arrivals_path, table_path)
    )
    change_kinds = {row["transaction_id"]: row["change_kind"] for row in changed_rows}
    assert_same_rows(
        spark.read.parquet(table_path),
        expected_feature_rows(list(merged_by_id.values())),
    )
    assert (change_kinds[1], change_kinds[500], change_kinds[1000]) == (
        "updated",
        "restated",
        "inserted",
    )
    assert len(corrections) < len(change_kinds) < len(history)

    mtimes_before = get_file_mtimes(table_path)
    assert feature_store.refresh_features(spark, arrivals_path, table_path).isEmpty()
    assert get_file_mtimes(table_path) == mtimes_before


def test_large_table_build_and_refresh_avoid_shuffle_by_date(
    spark, tmp_path, as_if_large, monkeypatch
):
    plans, original_write = [], parquet.write

    def capture_plan_and_write(
        df, path, mode="errorifexists", partition_by=(), **options
    ):
        if partition_by:
            plans.append(get_query_plan(df))
        original_write(df, path, mode, partition_by, **options)

    monkeypatch.setattr(parquet, "write", capture_plan_and_write)
    # Shrink the filter so that keys collide and share time ranges.
    monkeypatch.setattr(arrivals, "FILTER_WORDS", 3, raising=False)
    history = random_payments(70, seed=4, days=10)
    table_path = str(tmp_path / "table")
    corrections = [
        history[0]
        | {"tx_datetime": NOON - 12 * DAY, "customer_id": 3, "terminal_id": 4},
        history[1] | {"tx_fraud": 1 - history[1]["tx_fraud"]},
        make_payment(1000, NOON - 9 * DAY, customer=2, terminal=60),
    ]
    source_path = store(tmp_path / "history", history + history[:9])
    arrivals_path = store(
        tmp_path / "feed",
        [arrival(*pair) for pair in enumerate(corrections)],
        ARRIVAL_SCHEMA,
    )
    with session_defaults(spark, {"spark.txrisk.fileRows": "0"}):
        feature_store.build_features(spark, source_path, table_path)
        feature_store.refresh_features(spark, arrivals_path, table_path)

    merged_by_id = {row["transaction_id"]: row for row in history + corrections}
    assert_same_rows(
        spark.read.parquet(table_path),
        expected_feature_rows(list(merged_by_id.values())),
    )
    assert ["REBALANCE" in plan for plan in plans] == [False] * 3


def test_split_writes_each_period_with_validation_as_subset_of_test(spark, tmp_path):
    days_ago = {"train": 40, "neither": 24, "test": 10, "validation": 0}
    rows = [
        make_feature_row(offset, NOON - offset * DAY) for offset in days_ago.values()
    ]
    output_dir = str(tmp_path / "out")
    summary_df = feature_store.split_periods(
        spark, store(tmp_path / "in", rows, FEATURE_ROW_SCHEMA), output_dir
    )
    row_counts = {row.period_name: row.n_rows for row in summary_df.collect()}
    assert row_counts == {"train": 1, "test": 2, "validation": 1, "neither": 1}
    for name, ids in {"train": {40}, "test": {10, 0}, "validation": {0}}.items():
        assert {
            row.transaction_id
            for row in read_table(spark, f"{output_dir}/{name}").collect()
        } == ids
