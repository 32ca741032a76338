"""Arithmetic helpers with defined behaviour for nulls, NaN, infinities and division by zero."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and +/-infinity. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    part = F.col(part) if isinstance(part, str) else part
    return F.try_divide(part * 100.0, total)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def differs_beyond(left: Column, right: Column, tolerance: float) -> Column:
    """Check if two doubles differ by more than `tolerance`, relative to the smaller magnitude."""
    is_close = F.abs(left - right) <= tolerance * F.least(F.abs(left), F.abs(right))
    return ~((left == right) | is_close)


def first_true_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )


def all_true_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as an array, in input order."""
    names = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*names), "")
