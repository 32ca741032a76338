"""Skew-tolerant counts and sums over trailing time windows.

A sliding RANGE frame is re-aggregated for every row and processes a whole key in one task. Here
each window is the difference of two running sums, so all windows share one shuffle, one sort and
one pass. A hot key is split into groups, and each group receives a few summary rows with the
totals it needs from the others. Keys and `ts` must not be null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import DAY, epoch_hour
from txrisk.functions.digits import Digits
from txrisk.skew import MAX_BUSY_KEYS, SALT, BusyKeys, get_hot_key_threshold

# Maps each span's name to its inclusive (minimum, maximum) lag in time steps.
Spans = Mapping[int | str, tuple[int, int]]

_STEP, _SLICE = "_step", "_slice"
_SLICE_SECONDS = 15 * 60
_COUNT_AND_SUM = ("_n", "_sum")
_DOUBLE_EXPONENTS = 2100


@dataclass(frozen=True)
class Outline:
    """Table statistics needed to plan trailing aggregations.

    They are collected in one scan, plus a pass over any hot keys to find their hot slices.
    """

    digits: Digits
    busy: BusyKeys
    busy_slices: BusyKeys
    busy_others: BusyKeys

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        value_col: str,
        hourly_keys: Sequence[str] = (),
    ) -> "Outline":
        """Profile `df` for trailing totals of `value_col` by `keys` and hourly totals by `hourly_keys`."""
        df = df.withColumns(
            {"_exponent": Digits.exponent(value_col), _SLICE: _slice_of_day()}
        )
        grouping_sets = (
            [["_exponent"], keys, hourly_keys] if hourly_keys else [["_exponent"], keys]
        )
        counts = df.groupingSets(
            grouping_sets, "_exponent", *keys, *hourly_keys
        ).count()
        # Keys are never null in the input, so nulls identify which grouping set a count belongs to.
        is_exponent_group = F.coalesce(*keys, *hourly_keys).isNull()
        count_rows = (
            counts.filter(
                is_exponent_group
                | (F.col("count") > get_hot_key_threshold(df.sparkSession))
            )
            .withColumn("of_exponent", is_exponent_group)
            .orderBy(F.desc("of_exponent"), F.desc("count"))
            .take(_DOUBLE_EXPONENTS + MAX_BUSY_KEYS)
        )
        exponent_counts = [row for row in count_rows if row.of_exponent]
        key_counts = [row for row in count_rows if row[keys[0]] is not None]
        hourly_key_counts = [
            row for row in count_rows if row[keys[0]] is None and not row.of_exponent
        ]

        digits = Digits.of(
            value_col, {row["_exponent"]: row["count"] for row in exponent_counts}
        )
        hot_keys = BusyKeys.among(df, keys, key_counts)
        slice_keys = [*keys, _SLICE]
        hot_slices = (
            BusyKeys.of(hot_keys.only(df), slice_keys)
            if hot_keys
            else BusyKeys(slice_keys, None)
        )
        return cls(
            digits,
            hot_keys,
            hot_slices,
            BusyKeys.among(df, hourly_keys, hourly_key_counts),
        )


def with_trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    window_days: Sequence[int],
    row_id: str = "transaction_id",
    outline: Outline | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """For each W in `window_days`, add `n_W` and `sum_W`: the count and sum of `value_col` per key.

    Each window covers `ts` minus W days through `ts`, inclusive, at second precision. A row with a
    null value receives totals without contributing to them, which supports point-in-time lookups.
    `df` is read more than once, so either materialize it or pass a materialized table of the same
    transactions as `stored`.

    A window of whole days starts and ends at the same time of day. Hot keys are therefore split
    into time-of-day slices: a slice needs only its own rows and totals for the rest of each day.
    """
    stored = df if stored is None else stored
    outline = outline or Outline.of(stored, keys, value_col)
    digits = outline.digits
    digit_exprs = {f"digit{i}": sql for i, sql in enumerate(digits.split_sql())}
    terms = {"_n": _not_null_indicator(value_col)} | {
        f"_{digit}": F.expr(sql) for digit, sql in digit_exprs.items()
    }
    derived_cols = {_STEP: F.unix_seconds("ts"), **terms}

    if outline.busy:
        sliced, sliced_stored = (
            outline.busy.split(table, _SLICE, _slice_of_day()) for table in (df, stored)
        )
        hot_rows = sliced_stored.filter(F.col(_SLICE) >= 0)
        slice_summaries = _summarize_other_slices(
            hot_rows.withColumns(derived_cols), keys, list(terms)
        )
        timeline = _salt_hot_keys(
            sliced, hot_rows, outline.busy_slices, derived_cols, row_id, slice_summaries
        )
        partition_cols = [*keys, _SLICE, SALT]
    else:
        timeline = df.repartition(*keys).withColumns(derived_cols)
        partition_cols = list(keys)

    totals = _with_span_sums(
        timeline, partition_cols, list(terms), {w: (0, w * DAY) for w in window_days}
    )
    sum_exprs = [
        f"{digits.join_sql([f'{digit}_{w}' for digit in digit_exprs])} AS sum_{w}"
        for w in window_days
    ]
    return totals.selectExpr(*df.columns, *[f"n_{w}" for w in window_days], *sum_exprs)


def with_hourly_totals(
    df: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    value_col: str,
    spans: Spans,
    hot_keys: BusyKeys | None = None,
) -> DataFrame:
    """For each span S of clock hours, add `n_S` and `sum_S` of the integer `value_col` per key.

    `stored` is a materialized table of the same transactions; `df` may have additional columns.
    """
    hot_keys = BusyKeys.of(stored, keys) if hot_keys is None else hot_keys
    timeline = _salt_hot_keys(
        df, stored, hot_keys, _hourly_terms(value_col), "transaction_id"
    )
    return _with_span_sums(timeline, [*keys, SALT], _COUNT_AND_SUM, spans)


def look_up_hourly_totals(
    lookups: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    spans: Spans,
    row_id: str,
) -> DataFrame:
    """Like `with_hourly_totals`, but for materialized `lookups` against a separate `history`.

    Each `history` row aggregates `n` transactions in the hour of its `ts`, with their total in `sum`.
    """
    hot_keys = BusyKeys.of(lookups, keys)
    derived_cols = {_STEP: epoch_hour("ts"), "_n": F.col("n"), "_sum": F.col("sum")}
    hourly_totals = _sum_by_group(
        history.withColumns(derived_cols), [*keys, _STEP], _COUNT_AND_SUM
    )
    salted_lookups = hot_keys.salted(lookups, [row_id]).withColumn(
        _STEP, epoch_hour("ts")
    )
    timeline = salted_lookups.unionByName(
        hot_keys.for_each_salt(hourly_totals), allowMissingColumns=True
    )
    return _with_span_sums(timeline, [*keys, SALT], _COUNT_AND_SUM, spans)


def _slice_of_day() -> Column:
    return F.floor(F.pmod(F.unix_seconds("ts"), F.lit(DAY)) / _SLICE_SECONDS)


def _not_null_indicator(value_col: str) -> Column:
    return F.col(value_col).isNotNull().cast("bigint")


def _hourly_terms(value_col: str) -> dict[str, Column]:
    return {
        _STEP: epoch_hour("ts"),
        "_n": _not_null_indicator(value_col),
        "_sum": F.col(value_col),
    }


def _sum_by_group(
    df: DataFrame, group_cols: Sequence[Column | str], terms: Sequence[str]
) -> DataFrame:
    return df.groupBy(*group_cols).agg(*[F.sum(term).alias(term) for term in terms])


def _summarize_other_slices(
    df: DataFrame, keys: Sequence[str], terms: Sequence[str]
) -> DataFrame:
    """Return each day's totals before and after each slice, placed at its first and last time step."""
    midnight = (F.col(_STEP) - F.pmod(_STEP, F.lit(DAY))).alias("midnight")
    slice_totals = _sum_by_group(df, [*keys, midnight, _SLICE], terms)
    slice_map = F.map_from_entries(F.collect_list(F.struct(_SLICE, F.struct(*terms))))
    all_slices = F.explode(
        F.sequence(F.lit(0), F.lit(DAY // _SLICE_SECONDS - 1))
    ).alias(_SLICE)
    day_window = Window.partitionBy(*keys, "midnight")

    def sum_preceding_slices(order_by: Column, second_of_day: int) -> Column:
        preceding_window = day_window.orderBy(order_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        sum_exprs = [
            F.sum(f"cell.{term}").over(preceding_window).alias(term) for term in terms
        ]
        return F.struct((F.col("midnight") + second_of_day).alias(_STEP), *sum_exprs)

    summaries = F.array(
        sum_preceding_slices(F.asc(_SLICE), 0),
        sum_preceding_slices(F.desc(_SLICE), DAY - 1),
    )
    return (
        slice_totals.groupBy(*keys, "midnight")
        .agg(slice_map.alias("cells"))
        .select("*", all_slices)
        .withColumn("cell", F.col("cells")[F.col(_SLICE)])
        .select(*keys, _SLICE, summaries.alias("sides"))
        .select(*keys, _SLICE, F.inline("sides"))
    )


def _salt_hot_keys(
    df: DataFrame,
    stored: DataFrame,
    hot_keys: BusyKeys,
    derived_cols: dict[str, Column],
    row_id: str,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Union `df` with its `summaries` and add `SALT`. Suits groups with few distinct time steps.

    Rows of a group that is hot in `stored` are spread across salts and excluded from the sums.
    The group's totals per time step are replicated to every salt instead.

    `derived_cols` (time step and terms) depend only on the row, so they are added after the shuffle.
    """
    terms = [name for name in derived_cols if name != _STEP]
    timeline = hot_keys.salted(df, [row_id])
    partition_cols = hot_keys.keys
    if hot_keys:
        step_totals = _sum_by_group(
            hot_keys.only(stored).withColumns(derived_cols),
            [*hot_keys.keys, _STEP],
            terms,
        )
        summaries = (
            step_totals if summaries is None else summaries.unionByName(step_totals)
        )
        # The summaries are small enough to land in one task, which would then do all the replication.
        summaries = summaries.repartition(
            df.sparkSession.sparkContext.defaultParallelism
        )
        derived_cols, partition_cols = derived_cols | {
            t: F.when(F.col(SALT) < 0, derived_cols[t]) for t in terms
        }, [*partition_cols, SALT]
    if summaries is not None:
        timeline = timeline.unionByName(
            hot_keys.for_each_salt(summaries), allowMissingColumns=True
        )
        derived_cols = {
            c: F.when(F.col("ts").isNull(), F.col(c)).otherwise(derived_cols[c])
            for c in derived_cols
        }
    return timeline.repartition(*partition_cols).withColumns(derived_cols)


def _with_span_sums(
    timeline: DataFrame,
    partition_cols: Sequence[str],
    terms: Sequence[str],
    spans: Spans,
) -> DataFrame:
    """Sum each integer term `_x` over each span as `x_<span>`, and drop summary rows (null `ts`)."""
    window_spec = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {_STEP}"
    lags = sorted(
        {lag for min_lag, max_lag in spans.values() for lag in (min_lag, max_lag + 1)}
    )
    running_sums = [
        f"sum({term}) OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND {lag} PRECEDING)"
        f" AS {term}_until_{lag}"
        for term in terms
        for lag in lags
    ]
    span_sums = [
        f"coalesce({term}_until_{min_lag}, 0) - coalesce({term}_until_{max_lag + 1}, 0)"
        f" AS {term.lstrip('_')}_{span}"
        for term in terms
        for span, (min_lag, max_lag) in spans.items()
    ]
    keep_cols = [name for name in timeline.columns if name not in (_STEP, SALT, *terms)]
    return (
        timeline.selectExpr(*keep_cols, *running_sums)
        .dropna(subset="ts")
        .selectExpr(*keep_cols, *span_sums)
    )
