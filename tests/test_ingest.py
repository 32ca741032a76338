"""Tests for reading raw files, cleaning, upserting arrivals and exporting."""

import re
from math import nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import (
    assert_same_rows,
    get_file_mtimes,
    get_query_plan,
    collect_records,
)
from tests.rows import (
    DAY,
    NOON,
    SECOND,
    arrival,
    make_df,
    line,
    make_payment,
    random_payments,
    store,
    write_raw_file,
    model_version_rows,
)
from txrisk.jobs import ingest
from txrisk.operators import cleaning
from txrisk.plans.catalog import QUERIES
from txrisk.schemas import (
    ARRIVAL_SCHEMA,
    FILE_LINE_SCHEMA,
    MODEL_VERSION_SCHEMA,
    TRANSACTION_COLUMNS,
)
from txrisk.sources import raw_files
from txrisk.sources.tables import read_table, write_by_date

VALID_PAYMENT = make_payment(3_000_000_000)

# Intentionally corrupted field values.
INVALID_CELLS = {
    "transaction_id": ["", "Err", "1.5", "1e3", "9223372036854775808"],
    "tx_datetime": [
        "2022-11-28 24:00:00",
        "2022-02-30 10:00:00",
        "2022-11-28 12:00:60",
        "12",
    ],
    "terminal_id": ["Err", '"7', "7\\", "#7"],
    "tx_amount": ["ten", "Inf", "Infinity", "1.2.3"],
    "tx_fraud_scenario": ["", "0 # note"],
}


def make_line_rows(lines) -> list[dict]:
    return [
        {"line_id": n, "file_name": "a.txt", "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]


def make_lines_df(spark, lines):
    return make_df(spark, make_line_rows(lines), FILE_LINE_SCHEMA)


def clean_table(spark, path, rows) -> str:
    write_by_date(make_df(spark, rows), str(path))
    return str(path)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_parsing_nulls_only_the_invalid_field(spark, tmp_path, ending):
    cases = [
        (name, value) for name, values in INVALID_CELLS.items() for value in values
    ]
    lines = [line(VALID_PAYMENT | {name: value}) for name, value in cases]
    expected = [VALID_PAYMENT | {name: None} for name, _ in cases]
    assert_same_rows(
        raw_files.read_files(spark, write_raw_file(tmp_path, lines, ending)), expected
    )
    parsed_df = raw_files.with_parsed_columns(make_lines_df(spark, lines))
    assert_same_rows(parsed_df.select(*TRANSACTION_COLUMNS), expected)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_only_comments_and_blank_lines_are_skipped(spark, tmp_path, ending):
    header = ",".join(TRANSACTION_COLUMNS)
    null_row = dict.fromkeys(TRANSACTION_COLUMNS)
    lines = [
        "# " + header,
        "",
        "   ",
        header,
        "7",
        line(VALID_PAYMENT) + "," + "ü" * 20_000,
    ]
    expected = [null_row, null_row | {"transaction_id": 7}, VALID_PAYMENT]
    assert_same_rows(
        raw_files.read_files(spark, write_raw_file(tmp_path, lines, ending)), expected
    )


@pytest.mark.parametrize(
    "name, column, expected",
    [
        ("parse_transaction_files", "transaction_id", {1, 2, None}),
        ("clean_files_job", "transaction_id", {1}),
        ("files_to_scores_job", "transaction_id", {1}),
        ("rejected_lines", "line_id", {2, 3}),
        ("repair_hour_24", "line_id", {3}),
        ("file_quality_report", "n_incomplete", {2}),
    ],
)
def test_very_wide_and_tab_only_lines_are_treated_as_data(
    spark, tmp_path, name, column, expected
):
    extra_fields = "," * 21_000
    lines = [
        line(make_payment(1)) + extra_fields,
        "\t",
        line(make_payment(2, "2022-11-28 24:00:00")) + extra_fields,
    ]
    store(tmp_path / "tx_file_lines.parquet", make_line_rows(lines), FILE_LINE_SCHEMA)
    store(
        tmp_path / "model_versions.parquet", model_version_rows(), MODEL_VERSION_SCHEMA
    )
    values = [row[column] for row in QUERIES[name](spark, str(tmp_path)).collect()]
    assert (len(values), set(values)) == (len(expected), expected)


def test_accepted_line_text_is_not_shuffled(spark, tmp_path):
    lines = [line(VALID_PAYMENT), line(VALID_PAYMENT), "7"]
    lines_df = spark.read.parquet(
        store(tmp_path, make_line_rows(lines), FILE_LINE_SCHEMA)
    )
    assert not re.search(
        r"\bExchange\b", get_query_plan(cleaning.rejected_lines(lines_df))
    )


def test_cleaning_drops_invalid_rows(spark):
    invalid_overrides = [
        *[{name: None} for name in TRANSACTION_COLUMNS],
        *[{"tx_amount": amount} for amount in (nan, 0.0, -7.5)],
        *[{"customer_id": customer_id} for customer_id in (0, -1)],
    ]
    valid_rows = [VALID_PAYMENT, make_payment(-1, terminal=0, amount=0.001)]
    invalid_rows = [
        make_payment(tx_id) | override
        for tx_id, override in enumerate(invalid_overrides)
    ]
    assert_same_rows(
        cleaning.clean(make_df(spark, valid_rows + invalid_rows)), valid_rows
    )


def test_deduplication_keeps_earliest_valid_record_intact(spark):
    earliest_valid = make_payment(1, NOON + SECOND / 4, customer=5, amount=99.0)
    duplicates = [
        make_payment(1, NOON - DAY, amount=0.0),
        make_payment(1, NOON + SECOND / 2, customer=1, amount=1.0),
        make_payment(1, NOON + SECOND / 4, customer=6, amount=2.0),
        earliest_valid,
        earliest_valid,
    ]
    for rows in (duplicates, duplicates[::-1]):
        assert collect_records(cleaning.clean(make_df(spark, rows))) == [earliest_valid]


def test_rejected_lines_report_first_validation_error(spark):
    rows = [
        VALID_PAYMENT,
        VALID_PAYMENT,
        make_payment(1, None, amount=nan),
        make_payment(2, customer=0, amount=-1.0),
    ]
    lines = ["# header", *map(line, rows), line(make_payment(3, customer=0))]
    rejected_df = cleaning.rejected_lines(make_lines_df(spark, lines))
    assert sorted(rejected_df.select("line_id", "reason", "bad_column").collect()) == [
        (3, "duplicate", None),
        (4, "incomplete", "tx_datetime"),
        (5, "bad_amount", None),
        (6, "bad_customer", None),
    ]


def test_hour_24_repair_keeps_original_date(spark):
    timestamps = ["2022-11-28 24:24:24", "2022-11-28 00:24:24", "2022-11-31 24:00:00"]
    repaired_df = cleaning.repair_hour_24(
        make_lines_df(spark, [line(make_payment(1, ts)) for ts in timestamps])
    )
    ts = NOON.replace(hour=0, minute=24, second=24)
    assert collect_records(repaired_df) == [{"line_id": 1, **make_payment(1, ts)}]


def test_clean_files_overwrites_existing_table(spark, tmp_path):
    raw_path = write_raw_file(
        tmp_path / "files", [line(VALID_PAYMENT), line(make_payment(2, customer=0))]
    )
    write_raw_file(
        tmp_path / "files", [line(VALID_PAYMENT | {"tx_datetime": NOON + DAY})]
    )
    table_path = clean_table(spark, tmp_path / "clean", [make_payment(99)])
    ingest.merge_arrivals(
        spark,
        store(tmp_path / "new", [arrival(1, make_payment(5))], ARRIVAL_SCHEMA),
        table_path,
    )
    for _ in range(2):
        ingest.clean_files(spark, raw_path, table_path)
        assert collect_records(read_table(spark, table_path).drop("tx_date")) == [
            VALID_PAYMENT
        ]


def test_merge_upserts_latest_valid_arrival_and_is_idempotent(spark, tmp_path):
    table_path = clean_table(
        spark, tmp_path / "clean", [make_payment(1), make_payment(2), make_payment(3)]
    )
    arrival_rows = [
        arrival(9, make_payment(1, amount=20.0), NOON),
        arrival(1, make_payment(1, amount=30.0), NOON + DAY),
        arrival(2, make_payment(1, amount=40.0), NOON + DAY),
        arrival(3, make_payment(2, amount=-1.0)),
        arrival(4, make_payment(3)),
        arrival(5, make_payment(4)),
    ]
    arrivals_path = store(tmp_path / "arrivals", arrival_rows, ARRIVAL_SCHEMA)
    merged_rows = [
        make_payment(1, amount=40.0),
        make_payment(2),
        make_payment(3),
        make_payment(4),
    ]
    change_kinds = ["updated", "unchanged", "unchanged", "inserted"]
    expected = [
        row | {"change_kind": kind} for row, kind in zip(merged_rows, change_kinds)
    ]
    assert_same_rows(ingest.merge_arrivals(spark, arrivals_path, table_path), expected)
    assert_same_rows(spark.read.parquet(table_path).drop("tx_date"), merged_rows)

    mtimes_before = get_file_mtimes(table_path)
    rerun_df = ingest.merge_arrivals(spark, arrivals_path, table_path)
    assert_same_rows(
        rerun_df, [row | {"change_kind": "unchanged"} for row in merged_rows]
    )
    assert get_file_mtimes(table_path) == mtimes_before


def test_exported_files_sorted_by_path_are_in_time_order(spark, tmp_path, as_if_large):
    rows = random_payments(200, seed=1) + [make_payment(n) for n in range(1000, 1100)]
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_file_mtimes(checkpoint_dir)
    ingest.export_in_time_order(
        spark, store(tmp_path / "in", rows), str(tmp_path / "out")
    )
    files = sorted(Path(tmp_path / "out").rglob("*.parquet"))
    assert get_file_mtimes(checkpoint_dir) == mtimes_before
    # Ordering relies on fixed-width partition directory names, not on Spark's part file numbers.
    assert len({file.parent for file in files}) == len(files)
    assert all(re.fullmatch(r"block=\d{10}", file.parent.name) for file in files)
    exported_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    rows.sort(
        key=lambda row: (
            row["tx_datetime"].replace(microsecond=0),
            row["transaction_id"],
        )
    )
    assert len(files) > 4
    assert [row["transaction_id"] for row in exported_rows] == [
        row["transaction_id"] for row in rows
    ]
    assert [row["row_position"] for row in exported_rows] == list(range(1, 301))
