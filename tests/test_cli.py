"""Tests that the CLI passes its options to the jobs."""

import pytest

from tests.rows import DAY, NOON, line, make_payment, write_raw_file
from txrisk import cli
from txrisk.plans.catalog import QUERIES
from txrisk.sources.tables import read_table
from txrisk.sources.topics import KafkaTopic


def run(command: str) -> None:
    cli.main(command.split())


def test_end_to_end_from_raw_files_to_scored_messages(
    spark, registry, tmp_path, capsys
):
    payments = [
        make_payment(n, NOON - n * DAY, amount=50.0 * n, fraud=n % 2)
        for n in range(1, 6)
    ]
    raw_dir = write_raw_file(tmp_path / "files", [line(row) for row in payments])
    out = tmp_path
    run(f"clean-files --files {raw_dir} --target {out}/clean")
    run(f"build-features --transactions {out}/clean --target {out}/features --is-clean")
    run(
        f"validate --features {out}/features --registry {registry} --metric-log {out}/metrics"
        " --period 2022-11-25 2022-11-28"
    )
    run(f"replay-sample --features {out}/features --sink {out}/topic --size 3")
    run(
        f"stream-score --source {out}/topic --sink {out}/results --registry {registry}"
        f" --quarantine {out}/quarantine --checkpoint {out}/checkpoint --version 3"
    )
    assert "|staging|2|3|2|50.0|0.75|" in capsys.readouterr().out.replace(" ", "")
    assert read_table(spark, f"{out}/results").count() == 3


def test_rate_limit_splits_backlog_into_micro_batches(
    spark, awkward_data, registry, tmp_path
):
    run(
        f"stream-count-frauds --source archive:{awkward_data}/scoring_messages.parquet"
        f" --registry {registry} --target {tmp_path}/totals --checkpoint {tmp_path}/checkpoint"
        " --limit maxFilesPerTrigger=1"
    )
    run(f"compact-table --table {tmp_path}/totals")
    assert len(list(tmp_path.glob("totals/batch=*"))) == 3
    assert [
        row.n_messages for row in read_table(spark, f"{tmp_path}/totals").collect()
    ] == [500]


def test_window_lengths_are_configurable(spark, sample_data, tmp_path):
    run(
        f"snapshot-customers --transactions {sample_data}/card_transactions.parquet"
        f" --target {tmp_path}/snapshot --moment 2022-12-01 --window-days 2 14"
    )
    columns = read_table(spark, f"{tmp_path}/snapshot").columns
    assert columns[2::2] == ["customer_id_nb_tx_2", "customer_id_nb_tx_14"]


def test_lists_queries_and_writes_query_result(spark, sample_data, tmp_path, capsys):
    run("list")
    assert [text.split()[0] for text in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    run(f"query time_range_profile --data {sample_data} --target {tmp_path}/profile")
    assert read_table(spark, f"{tmp_path}/profile").count() == 1


def test_kafka_options_are_loaded_from_file_and_never_printed(
    spark, sample_data, tmp_path, monkeypatch, capsys
):
    options_file = tmp_path / "kafka.properties"
    captured = []
    monkeypatch.setattr(
        KafkaTopic, "append", lambda topic, _: captured.append(topic.writer_options())
    )
    command = (
        f"replay-sample --features {sample_data}/feature_rows.parquet"
        f" --sink kafka://a:1,b:2/payments --kafka-options {options_file}"
    )
    # Dummy password, used only in this test.
    options_file.write_text('# login\nkafka.sasl.jaas.config = password="made-up";\n')
    run(command)
    auth_options = {"kafka.sasl.jaas.config": 'password="made-up";'}
    assert captured == [
        {"kafka.bootstrap.servers": "a:1,b:2", "topic": "payments", **auth_options}
    ]

    options_file.write_text("password made-up\n")
    with pytest.raises(SystemExit):
        run(command)
    assert "made-up" not in "".join(capsys.readouterr())


@pytest.mark.parametrize("command", cli.JOBS)
def test_every_job_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(f"{command} --help")
    assert f"txrisk {command}" in capsys.readouterr().out
