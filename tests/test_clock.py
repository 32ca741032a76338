"""Tests that date arithmetic uses UTC in any session time zone and that period bounds are inclusive."""

from datetime import date, datetime, timedelta

import pytest

from tests.compare import assert_same_rows, collect_records
from tests.rows import DAY, SECOND, make_df
from txrisk.functions import clock
from txrisk.schemas import TIMESTAMP, struct
from txrisk.settings import TRAINING_PERIOD, Period, FeatureWindows, utc

TIMESTAMP_SCHEMA = struct(ts=TIMESTAMP)


def test_calendar_fields_at_boundaries(spark):
    boundaries = [
        datetime(2022, 11, 5),
        datetime(2022, 11, 6, 4, 30),
        datetime(2022, 11, 7),
        datetime(2022, 11, 7, 7),
        datetime(2022, 3, 13, 2, 30),
        datetime(2024, 3, 1),
        datetime(1970, 1, 1),
    ]
    timestamps = [
        boundary + offset * SECOND
        for boundary in boundaries
        for offset in (-1, -0.000001, 0, 0.999999)
    ]
    actual = make_df(spark, [{"ts": ts} for ts in timestamps], TIMESTAMP_SCHEMA).select(
        "ts",
        clock.truncate_to_second("ts").alias("second"),
        clock.format_utc("ts").alias("text"),
        clock.utc_date("ts").alias("date"),
        clock.week_start("ts").alias("monday"),
        clock.epoch_hour("ts").alias("hour"),
        clock.add_seconds("ts", -30 * clock.DAY).alias("month_ago"),
        clock.is_weekend("ts").alias("weekend"),
        clock.is_night("ts").alias("night"),
    )
    expected = [
        {
            "ts": ts,
            "second": ts.replace(microsecond=0),
            "text": f"{ts:%Y-%m-%d %H:%M:%S}",
            "date": ts.date(),
            "monday": ts.date() - ts.weekday() * DAY,
            "hour": (ts - datetime(1970, 1, 1)) // timedelta(hours=1),
            "month_ago": ts - 30 * DAY,
            "weekend": int(f"{ts:%a}" in ("Sat", "Sun")),
            "night": int(ts.hour <= 6),
        }
        for ts in timestamps
    ]
    assert_same_rows(actual, expected)


def test_period_includes_both_bounds_but_not_rest_of_last_day(spark):
    start = datetime(2022, 10, 5)
    end = datetime(2022, 11, 4)
    df = make_df(
        spark,
        [{"ts": ts} for ts in (start - SECOND, start, end, end + SECOND)],
        TIMESTAMP_SCHEMA,
    )
    assert collect_records(df.filter(TRAINING_PERIOD.holds())) == [
        {"ts": start},
        {"ts": end},
    ]


def test_naive_timestamps_are_treated_as_utc():
    assert (
        utc(date(2022, 11, 5)) == utc("2022-11-05") == utc("2022-11-05T03:00:00+03:00")
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period.of("2022-11-05", "2022-11-04")


@pytest.mark.parametrize("days, delay", [((), 7), ((0, 7), 7), ((7, 7), 7), ((1,), -1)])
def test_rejects_invalid_feature_windows(days, delay):
    with pytest.raises(ValueError):
        FeatureWindows(days, delay)
