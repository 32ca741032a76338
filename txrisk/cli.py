"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.jobs import feature_store, ingest, modelling, serving, upkeep
from txrisk.plans.catalog import QUERIES
from txrisk.session import get_session
from txrisk.settings import FEATURE_WINDOWS, Period, FeatureWindows, utc
from txrisk.sources.tables import write_table
from txrisk.sources.topics import (
    ArchiveSource,
    FolderTopic,
    KafkaTopic,
    Sink,
    Source,
    Topic,
)
from txrisk.sources.workspace import scratch_scope
from txrisk.streaming import monitoring, refresh, scoring, tracking, transactions
from txrisk.streaming.runtime import Run

# Jobs that return a small summary DataFrame, which the CLI prints.
REPORTS = {
    "split-periods": feature_store.split_periods,
    "train": modelling.train,
    "validate": modelling.validate,
    "retrain-and-promote": modelling.retrain_and_promote,
    "fit-weights": modelling.fit_weights,
    "search-penalty": modelling.search_penalty,
}

JOBS = {
    "clean-files": ingest.clean_files,
    "clean-table": ingest.clean_table,
    "reject-lines": ingest.reject_lines,
    "merge-arrivals": ingest.merge_arrivals,
    "export-in-time-order": ingest.export_in_time_order,
    "build-features": feature_store.build_features,
    "backfill-features": feature_store.backfill_features,
    "refresh-features": feature_store.refresh_features,
    "snapshot-customers": feature_store.snapshot_customers,
    **REPORTS,
    "fit-and-score": modelling.fit_and_score,
    "fit-challenger": modelling.fit_challenger,
    "release-forest": modelling.release_forest,
    "score-table": serving.score_table,
    "score-with-saved-model": serving.score_with_saved_model,
    "files-to-scores": serving.files_to_scores,
    "score-requests": serving.score_requests,
    "check-known-frauds": serving.check_known_frauds,
    "publish-features": serving.publish_features,
    "replay-sample": serving.replay_sample,
    "repair-results": serving.repair_results,
    "stream-score": scoring.score_topic,
    "stream-score-with-saved-model": scoring.score_topic_with_saved_model,
    "stream-sort-out": scoring.sort_out_messages,
    "stream-append-scores": scoring.append_scores,
    "stream-upsert-scores": scoring.upsert_scores,
    "stream-alerts": scoring.raise_alerts,
    "stream-count-frauds": monitoring.count_frauds,
    "stream-hourly-alerts": monitoring.track_hourly_alerts,
    "stream-shadow": monitoring.compare_in_shadow,
    "stream-refit": refresh.score_and_refit,
    "stream-clean-files": transactions.clean_landing_files,
    "stream-customers": tracking.track_customers,
    "stream-terminals": tracking.track_terminals,
    "stream-score-arrivals": transactions.score_arrivals,
    "copy-table": upkeep.copy_table,
    "compact-table": upkeep.compact_table,
    "register-model": upkeep.register_model,
    "serve-version": upkeep.serve_version,
}

_TOPIC_TYPES = (Source, Sink, Topic)
_TOPIC_HELP = (
    "kafka://HOST:PORT[,HOST:PORT]/TOPIC, a folder, or for a source archive:PATH"
)

# Keyword arguments to `add_argument` for each type annotation that maps to a single option.
_OPTION_BY_TYPE = {
    str: {"metavar": "PATH"},
    int: {"type": int, "metavar": "N"},
    int | None: {"type": int, "metavar": "N"},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": utc, "metavar": "TIME"},
    Period: {"type": utc, "nargs": 2, "metavar": ("FROM", "TO")},
    **{
        topic_type: {"metavar": "TOPIC", "help": _TOPIC_HELP}
        for topic_type in _TOPIC_TYPES
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txrisk").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{_get_doc_summary(query)}")
    elif args.command == "query":
        _run_query(get_session(f"txrisk {args.name}"), args)
    else:
        try:
            job_kwargs = {
                p.name: _resolve_argument(p, args)
                for p in _get_job_parameters(JOBS[args.command])
            }
        except (ValueError, OSError) as exc:
            parser.error(str(exc))
        _run_job(get_session(f"txrisk {args.command}"), args.command, job_kwargs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txrisk", description="Card-fraud jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        _add_options(job_parser, _get_job_parameters(job))

    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a data folder."
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--data", required=True, metavar="PATH")
    query_parser.add_argument(
        "--target", metavar="PATH", help="store the result instead of printing it"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, metavar="N", help="how many rows to print"
    )
    return parser


def _run_job(spark: SparkSession, command: str, job_kwargs: dict) -> None:
    with scratch_scope(spark):
        result = JOBS[command](spark, **job_kwargs)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif command in REPORTS:
            result.show(truncate=False)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    with scratch_scope(spark):
        result_df: DataFrame = QUERIES[args.name](spark, args.data)
        if args.target:
            write_table(result_df, args.target)
        else:
            result_df.printSchema()
            result_df.show(args.rows, truncate=False)


def _add_options(
    parser: argparse.ArgumentParser, parameters: list[inspect.Parameter]
) -> None:
    add = parser.add_argument
    for parameter in parameters:
        if parameter.annotation is FeatureWindows:
            add(
                "--window-days",
                type=int,
                nargs="+",
                default=FEATURE_WINDOWS.days,
                metavar="N",
            )
            add(
                "--label-delay-days",
                type=int,
                default=FEATURE_WINDOWS.label_delay_days,
                metavar="N",
            )
        elif parameter.annotation is Run:
            add("--checkpoint", required=True, metavar="PATH")
            add(
                "--interval",
                help="such as '10 seconds'; without it, end once caught up",
            )
            add(
                "--limit",
                action="append",
                default=[],
                metavar="OPTION=VALUE",
                help="batch size",
            )
        else:
            add(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_OPTION_BY_TYPE[parameter.annotation],
            )
    if any(parameter.annotation in _TOPIC_TYPES for parameter in parameters):
        # Read Kafka options from a file to keep credentials out of process lists and shell history.
        add("--kafka-options", type=Path, metavar="FILE", help="lines of OPTION=VALUE")


def _resolve_argument(parameter: inspect.Parameter, args: argparse.Namespace) -> object:
    if parameter.annotation is FeatureWindows:
        return FeatureWindows(tuple(args.window_days), args.label_delay_days)
    if parameter.annotation is Run:
        return Run(args.checkpoint, args.interval, _parse_settings(args.limit))
    value = getattr(args, parameter.name)
    if parameter.annotation is Period and not isinstance(value, Period):
        return Period.of(*value)
    if parameter.annotation in _TOPIC_TYPES:
        topic = _parse_topic(value, args.kafka_options)
        if not isinstance(topic, parameter.annotation):
            raise ValueError(f"{value} cannot be published to")
        return topic
    return value


def _parse_topic(address: str, options_file: Path | None) -> Source | Sink:
    if address.startswith("kafka://"):
        servers, _, topic = address.removeprefix("kafka://").partition("/")
        if not servers or not topic:
            raise ValueError("a Kafka topic is given as kafka://HOST:PORT/TOPIC")
        lines = options_file.read_text().splitlines() if options_file else []
        return KafkaTopic(servers, topic, _parse_settings(lines))
    if address.startswith("archive:"):
        return ArchiveSource(address.removeprefix("archive:"))
    return FolderTopic(address)


def _parse_settings(lines: Sequence[str]) -> dict[str, str]:
    settings = {}
    for line_number, line in enumerate(map(str.strip, lines), 1):
        if line and not line.startswith("#"):
            name, separator, value = line.partition("=")
            if not separator:
                raise ValueError(
                    f"option {line_number} is not of the form OPTION=VALUE"
                )
            settings[name.strip()] = value.strip()
    return settings


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
