"""UTC calendar arithmetic on timestamp columns.

All results are derived from Unix epoch time, so they are independent of the session and system
time zones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400

LAST_NIGHT_HOUR = 6
SATURDAY = 5


def epoch_hour(ts: Column | str) -> Column:
    return F.floor(F.unix_seconds(ts) / HOUR)


def truncate_to_interval(ts: Column | str, seconds: int) -> Column:
    """Round `ts` down to a multiple of `seconds` since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def truncate_to_second(ts: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_seconds(ts))


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to `ts`. Adding an interval would count days in the session time zone."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds * 10**6)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY).cast("int"))


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the week containing `ts`."""
    return F.trunc(utc_date(ts), "week")


def format_utc(ts: Column | str) -> Column:
    """Format `ts` as yyyy-MM-dd HH:mm:ss in UTC, truncating fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")


def is_weekend(ts: Column | str) -> Column:
    return (F.weekday(utc_date(ts)) >= SATURDAY).cast("int")


def is_night(ts: Column | str) -> Column:
    return (F.pmod(epoch_hour(ts), F.lit(24)) <= LAST_NIGHT_HOUR).cast("int")
