"""Streaming jobs that clean and score raw transactions on arrival."""

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions import clock
from txrisk.operators import cleaning, features, lookup
from txrisk.operators.arrivals import ARRIVAL_ORDER
from txrisk.operators.scoring import with_score
from txrisk.schemas import (
    ARRIVAL_SCHEMA,
    BIGINT,
    SCORED_ARRIVAL_SCHEMA,
    TRANSACTION_SCHEMA,
    struct,
)
from txrisk.settings import FEATURE_WINDOWS, Period
from txrisk.sources import filesystem, raw_files
from txrisk.sources.batch_log import BatchLog
from txrisk.sources.literals import create_small_dataframe
from txrisk.sources.pacing import UNLIMITED_TRIGGER_OPTIONS
from txrisk.sources.registry import Registry
from txrisk.sources.tables import DATE, filter_by_periods, read_table, write_by_date
from txrisk.sources.topics import read_table_stream
from txrisk.sources.workspace import materialize
from txrisk.streaming.runtime import Run, first_seen

_POSITION_SCHEMA = struct(arrived_micros=BIGINT, arrival_id=BIGINT)


def clean_landing_files(
    spark: SparkSession, files: str, target: str, run: Run
) -> StreamingQuery:
    """Stream raw files and append valid, deduplicated transactions to the clean table."""
    valid_df = cleaning.filter_valid(
        raw_files.read_files_stream(spark, files, **run.limits)
    )
    return run.into_table(
        first_seen(valid_df, ["transaction_id"]), target, large_state=True
    )


def score_arrivals(
    spark: SparkSession,
    arrivals: str,
    history: str,
    registry: str,
    target: str,
    run: Run,
    version: int | None = None,
    accept_disorder: bool = False,
) -> StreamingQuery:
    """Score each new raw transaction once, using point-in-time features as of its arrival.

    Features come from previously scored arrivals and the clean table `history`, which must not
    change. On the first run, the history's ids are loaded into streaming state and its rows are
    aggregated by terminal and hour. Later batches read only the dates in their lookback windows.

    Files must arrive ordered by `arrived_at` and `arrival_id`. An arrival that precedes one
    already scored fails the query, because that score should have included it. Restart with
    `accept_disorder` to allow out-of-order arrivals.
    """
    model = Registry(spark, registry).load(version)
    score_log = BatchLog.create(spark, target, SCORED_ARRIVAL_SCHEMA)
    position_log = BatchLog.create(spark, f"{target}/_positions", _POSITION_SCHEMA)
    history_df = read_table(spark, history, TRANSACTION_SCHEMA)
    history_hourly_df = _terminal_hours(history_df, f"{target}/_terminal_hours")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        position = F.struct(F.unix_micros("arrived_at"), "arrival_id")
        dates = F.collect_set(clock.utc_date("tx_datetime"))
        min_position, max_position, dates = batch_df.agg(
            F.min(position), F.max(position), dates
        ).first()
        high_water_mark = position_log.batch(batch_id - 1).collect() if batch_id else []
        if (
            min_position
            and high_water_mark
            and min_position < high_water_mark[0]
            and not accept_disorder
        ):
            raise ValueError(
                f"arrival {min_position.arrival_id} landed after a later one was scored"
            )
        high_water_mark = sorted(filter(None, [*high_water_mark, max_position]))[-1:]
        position_log.write(
            create_small_dataframe(spark, high_water_mark, _POSITION_SCHEMA), batch_id
        )

        def filter_to_lookback(df: DataFrame, lookback_days: int) -> DataFrame:
            return filter_by_periods(
                df, *_build_lookback_periods(dates, lookback_days)
            ).drop(DATE)

        prior_df = score_log.read(before=batch_id).select(TRANSACTION_SCHEMA.names)
        prior_df = filter_to_lookback(prior_df, FEATURE_WINDOWS.reach_days)
        lookback_df = (
            filter_to_lookback(history_df, max(FEATURE_WINDOWS.days))
            .select(prior_df.columns)
            .union(prior_df)
        )
        prior_hourly_df = lookup.terminal_hours(features.with_ts(prior_df))
        hourly_df = filter_to_lookback(
            history_hourly_df, FEATURE_WINDOWS.reach_days
        ).unionByName(prior_hourly_df)
        features_df = lookup.features_on_arrival(
            batch_df.filter("is_new"), lookback_df, hourly_df
        )
        score_log.write(with_score(features_df, model), batch_id)

    history_ids_df = read_table_stream(
        spark, history, struct(transaction_id=BIGINT), **UNLIMITED_TRIGGER_OPTIONS
    )
    stream_df = _get_earliest_arrivals(
        read_table_stream(spark, arrivals, ARRIVAL_SCHEMA, **run.limits), history_ids_df
    )
    return run.start(stream_df, score_batch, mode="update", large_state=True)


def _get_earliest_arrivals(arrivals: DataFrame, history_ids_df: DataFrame) -> DataFrame:
    """Return the earliest valid arrival so far per transaction, flagging unseen ids as `is_new`.

    Ids in `history_ids_df` are treated as earlier than any arrival.
    """
    combined_df = cleaning.filter_valid(arrivals).unionByName(
        history_ids_df, allowMissingColumns=True
    )
    earliest_arrival = F.min(
        F.struct(*ARRIVAL_ORDER, "batch_time", *cleaning.NON_KEY_COLUMNS)
    ).alias("first")
    return (
        combined_df.withColumn("batch_time", F.current_timestamp())
        .groupBy("transaction_id")
        .agg(
            earliest_arrival,
            F.min("batch_time").alias("since"),
            F.max("batch_time").alias("now"),
        )
        .filter("first.batch_time = now AND first.arrival_id IS NOT NULL")
        .selectExpr("transaction_id", "first.*", "since = now AS is_new")
    )


def _terminal_hours(history: DataFrame, path: str) -> DataFrame:
    """Return `history` aggregated by terminal and hour, writing it to `path` on the first run."""
    spark = history.sparkSession
    marker_path = f"{path}/_complete"
    if not filesystem.exists(spark, marker_path):
        write_by_date(lookup.terminal_hours(features.with_ts(history)), path)
        filesystem.create_text_atomically(spark, marker_path, "")
    return read_table(spark, path)


def _build_lookback_periods(dates: Iterable[date], lookback_days: int) -> list[Period]:
    """Return periods covering each date and the preceding `lookback_days`, merging overlaps."""
    intervals: list[list[int]] = []
    for day in sorted(tx_date.toordinal() for tx_date in dates):
        if not intervals or day - lookback_days > intervals[-1][1]:
            intervals.append([max(day - lookback_days, 1), day])
        intervals[-1][1] = day
    return [
        Period.of(
            date.fromordinal(start), datetime.combine(date.fromordinal(end), time.max)
        )
        for start, end in intervals
    ]
