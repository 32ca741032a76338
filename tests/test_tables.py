"""Tests that table writes neither lose nor duplicate rows, even when interrupted."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import (
    assert_same_rows,
    get_file_mtimes,
    get_query_plan,
    collect_records,
)
from tests.rows import DAY, NOON, SECOND, make_feature_row, make_df, make_payment, store
from txrisk.jobs import ingest, serving, upkeep
from txrisk.schemas import ARRIVAL_SCHEMA, FEATURE_ROW_SCHEMA, TRANSACTION_SCHEMA
from txrisk.settings import VALIDATION_PERIOD
from txrisk.sources import parquet, tables, workspace
from txrisk.sources.batch_log import BatchLog
from txrisk.sources.dataset import Dataset

KEY = ["transaction_id"]


def write_partitioned_by_date(spark, path, rows) -> str:
    tables.write_by_date(make_df(spark, rows), str(path))
    return str(path)


def test_batch_writes_are_idempotent_and_partial_batches_are_ignored(spark, tmp_path):
    log = BatchLog.create(spark, str(tmp_path), TRANSACTION_SCHEMA)
    assert log.read().isEmpty()
    for _ in range(2):
        log.write(make_df(spark, [make_payment(1)]), 0)
    store(tmp_path / "batch=1", [make_payment(99)])
    assert collect_records(log.read()) == [make_payment(1)]
    log.write(make_df(spark, [make_payment(2)]), 1)
    assert_same_rows(
        tables.read_table(spark, str(tmp_path)), [make_payment(1), make_payment(2)]
    )


def test_batch_log_rejects_schema_mismatch_and_stale_batch_id(spark, tmp_path):
    log = BatchLog.create(spark, str(tmp_path), TRANSACTION_SCHEMA)
    for _ in range(2):
        log.append(make_df(spark, [make_payment(1)]))
    with pytest.raises(ValueError, match="past batch 0"):
        log.write(make_df(spark, [make_payment(2)]), 0)
    with pytest.raises(ValueError, match="other columns"):
        BatchLog.create(spark, str(tmp_path), ARRIVAL_SCHEMA)


def test_compaction_changes_input_files_but_preserves_rows(spark, tmp_path):
    log = BatchLog.create(spark, str(tmp_path), TRANSACTION_SCHEMA, KEY)
    log.append(make_df(spark, [make_payment(1), make_payment(2), make_payment(3)]))
    log.append(make_df(spark, [make_payment(1, amount=None)]))
    upkeep.compact_table(spark, log.path)
    assert all("_snapshots" in file for file in log.read().inputFiles())
    log.append(make_df(spark, [make_payment(2, amount=7.0)]))
    assert_same_rows(
        log.read(),
        [make_payment(1, amount=None), make_payment(2, amount=7.0), make_payment(3)],
    )
    assert_same_rows(
        log.read(before=1), [make_payment(1), make_payment(2), make_payment(3)]
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table_path = write_partitioned_by_date(
        spark, tmp_path / "table", [make_payment(1), make_payment(2)]
    )
    updates_df = spark.read.parquet(
        store(tmp_path / "new", [make_payment(1, amount=5.0), make_payment(3)])
    )
    failing_expr = F.expr("IF(transaction_id = 3, raise_error('stop'), tx_amount)")
    with pytest.raises(PySparkException):
        tables.upsert(updates_df.withColumn("tx_amount", failing_expr), table_path)
    assert_same_rows(
        tables.read_table(spark, table_path).drop("tx_date"),
        [make_payment(1), make_payment(2)],
    )

    tables.upsert(updates_df, table_path)
    upkeep.copy_table(spark, table_path, str(tmp_path / "copy"))
    for df in (
        spark.read.parquet(table_path),
        spark.read.parquet(str(tmp_path / "copy")),
    ):
        assert_same_rows(
            df.drop("tx_date"),
            [make_payment(1, amount=5.0), make_payment(2), make_payment(3)],
        )


def test_upsert_writes_plain_parquet_and_skips_unaffected_partitions(
    spark, tmp_path, as_if_large
):
    unaffected_row = make_payment(3, NOON - 5 * DAY)
    table_path = write_partitioned_by_date(
        spark, tmp_path, [make_payment(1, NOON - DAY), make_payment(2), unaffected_row]
    )
    mtimes_before = get_file_mtimes(f"{table_path}/tx_date=2022-11-23")
    updates = [make_payment(1), make_payment(4, NOON + DAY)]
    tables.upsert(make_df(spark, updates), table_path)
    assert_same_rows(
        spark.read.parquet(table_path).drop("tx_date"),
        [*updates, make_payment(2), unaffected_row],
    )
    assert get_file_mtimes(f"{table_path}/tx_date=2022-11-23") == mtimes_before
    assert "Exchange" not in get_query_plan(tables.read_table(spark, table_path))
    assert not list(tmp_path.glob("_journal*"))


def test_interrupted_partition_overwrite_loses_no_rows(spark, tmp_path, monkeypatch):
    table_path = write_partitioned_by_date(
        spark, tmp_path, [make_payment(1), make_payment(2)]
    )
    original_write = parquet.write

    def delete_partition_and_fail(df, path, *args, **options):
        if path != table_path:
            return original_write(df, path, *args, **options)
        shutil.rmtree(tmp_path / "tx_date=2022-11-28")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(parquet, "write", delete_partition_and_fail)
        tables.upsert(make_df(spark, [make_payment(1, amount=5.0)]), table_path)
    merged_rows = [make_payment(1, amount=5.0), make_payment(2)]
    next_day_row = make_payment(3, NOON + DAY)
    assert_same_rows(tables.read_table(spark, table_path).drop("tx_date"), merged_rows)

    tables.upsert(make_df(spark, [next_day_row]), table_path)
    assert_same_rows(
        spark.read.parquet(table_path).drop("tx_date"), [*merged_rows, next_day_row]
    )


def test_upsert_requires_date_partitioned_table(spark, tmp_path):
    unpartitioned_path = store(tmp_path / "flat", [make_payment(1)])
    partitioned_path = str(tmp_path / "copy")
    with pytest.raises(ValueError, match="not stored by date"):
        tables.upsert(make_df(spark, [make_payment(2)]), unpartitioned_path)
    upkeep.copy_table(spark, unpartitioned_path, partitioned_path, by_date=True)
    tables.upsert(make_df(spark, [make_payment(2)]), partitioned_path)
    assert spark.read.parquet(partitioned_path).count() == 2


def test_job_rejects_target_that_overwrites_input_or_other_output(
    spark, tmp_path, registry
):
    table_path = store(tmp_path / "lake" / "table", [make_payment(1)])
    output_path = str(tmp_path / "out")
    mtimes_before = get_file_mtimes(table_path)
    for target in (
        table_path,
        f"file://{table_path}/",
        f"{table_path}/../table",
        str(tmp_path / "lake"),
    ):
        for job in (upkeep.copy_table, ingest.clean_table):
            with pytest.raises(ValueError, match="would erase"):
                job(spark, table_path, target=target)
    with pytest.raises(ValueError, match="would erase quarantine"):
        serving.score_table(
            spark, table_path, registry, output_path, f"{output_path}/unscored"
        )
    assert get_file_mtimes(table_path) == mtimes_before
    assert upkeep.copy_table(spark, table_path, f"{table_path}-copy").count() == 1


def test_partition_overwrite_supersedes_earlier_upserts(spark, tmp_path):
    table_path = str(tmp_path / "table")
    previous_day_row = make_feature_row(9, NOON - DAY)
    tables.write_by_date(
        make_df(spark, [make_feature_row(1), previous_day_row], FEATURE_ROW_SCHEMA),
        table_path,
    )
    updates_df = make_df(
        spark,
        [make_feature_row(1, amount=2.0), make_feature_row(2)],
        FEATURE_ROW_SCHEMA,
    )
    tables.upsert(tables.with_date(updates_df), table_path)
    new_row = make_feature_row(1, amount=3.0)
    tables.overwrite_date_partitions(
        make_df(spark, [new_row], FEATURE_ROW_SCHEMA),
        table_path,
        NOON.date(),
        NOON.date(),
    )
    assert_same_rows(
        tables.read_table(spark, table_path).drop("tx_date"),
        [new_row, previous_day_row],
    )


def test_moved_row_is_not_duplicated_when_old_partition_becomes_empty(spark, tmp_path):
    table_path = str(tmp_path / "table")
    yesterday = NOON - DAY
    old_rows = [make_feature_row(1, yesterday), make_feature_row(2, yesterday)]
    tables.write_by_date(make_df(spark, old_rows, FEATURE_ROW_SCHEMA), table_path)
    moved_df = make_df(spark, [make_feature_row(1)], FEATURE_ROW_SCHEMA)
    for _ in range(2):
        tables.overwrite_date_partitions(
            moved_df, table_path, yesterday.date(), NOON.date()
        )
        assert collect_records(
            tables.read_table(spark, table_path).drop("tx_date")
        ) == [make_feature_row(1)]


def test_empty_partitioned_table_is_readable_and_writable(spark, tmp_path):
    table_path = str(tmp_path / "table")
    tables.write_by_date(make_df(spark, [], FEATURE_ROW_SCHEMA), table_path)
    assert tables.read_table(spark, table_path).isEmpty()
    df = make_df(spark, [make_feature_row(1)], FEATURE_ROW_SCHEMA)
    assert (
        tables.overwrite_date_partitions(
            df, table_path, date(2022, 11, 1), date(2022, 11, 30)
        ).count()
        == 1
    )


def test_read_periods_prunes_date_partitions(spark, tmp_path):
    df = make_df(
        spark,
        [make_feature_row(1), make_feature_row(2, NOON - 9 * DAY)],
        FEATURE_ROW_SCHEMA,
    )
    tables.write_by_date(df, str(tmp_path))
    period_df = tables.read_periods(spark, str(tmp_path), VALIDATION_PERIOD)
    assert [row.transaction_id for row in period_df.collect()] == [1]
    assert "PartitionFilters: [isnotnull(tx_date" in get_query_plan(period_df)


def test_dataset_reads_job_output_with_upserts_applied(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    table_path = dataset.path("feature_rows")

    def make_df_with_extra_columns(rows):
        return tables.with_date(make_df(spark, rows, FEATURE_ROW_SCHEMA)).withColumn(
            "year", F.lit(2022)
        )

    tables.write_by_date(
        make_df_with_extra_columns([make_feature_row(1), make_feature_row(2)]),
        table_path,
    )
    tables.upsert(
        make_df_with_extra_columns(
            [make_feature_row(1, NOON - 9 * DAY), make_feature_row(3)]
        ),
        table_path,
    )
    assert_same_rows(
        dataset.features(VALIDATION_PERIOD).drop("tx_date"),
        [make_feature_row(2), make_feature_row(3)],
    )


def test_naive_timestamps_are_read_as_utc(spark, tmp_path):
    start = VALIDATION_PERIOD.start.replace(tzinfo=None)
    file_path = str(tmp_path / "part.parquet")
    pq.write_table(pa.table({"ts": [start - SECOND, start]}), file_path)
    assert collect_records(
        tables.read_periods(spark, file_path, VALIDATION_PERIOD)
    ) == [{"ts": start}]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(3))
    checkpoint_dir = workspace.get_checkpoint_dir(spark)
    mtimes_before = get_file_mtimes(checkpoint_dir)
    with workspace.scratch_scope(spark):
        file_uri, *_ = workspace.materialize(spark.range(5)).inputFiles()
        assert file_uri.startswith(
            Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
        )
    assert get_file_mtimes(checkpoint_dir) == mtimes_before
    assert outer_df.count() == 3


def test_retained_result_is_cleaned_up_by_enclosing_scope(spark):
    mtimes_before = get_file_mtimes(workspace.get_checkpoint_dir(spark))
    with workspace.scratch_scope(spark):
        with workspace.scratch_scope(spark) as retain:
            result_df = retain(workspace.materialize(spark.range(5)).filter("id > 2"))
        assert result_df.count() == 2
    assert get_file_mtimes(workspace.get_checkpoint_dir(spark)) == mtimes_before


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
