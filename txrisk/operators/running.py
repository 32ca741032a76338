"""Running aggregates over ordered data that is too large for a single task.

A window that is unpartitioned, or partitioned by low-cardinality keys, sends whole tables through
single tasks. Instead, the data is range-partitioned into blocks. Each block is scanned by its own
task and combined with an offset carried over from the preceding blocks. Only a block's first and
last key can span multiple blocks, so there are at most two offset rows per block, which are
broadcast. Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.sources.workspace import materialize

_BLOCK = "_block"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `running_<col>` (including the current row) and `total_<col>` for each of `value_cols`.

    Both are partitioned by `keys`. `order_by` must not produce ties.
    """
    return _compute_block_running_sums(
        _range_partition(df, keys, order_by), keys, order_by, value_cols
    ).drop(_BLOCK)


def with_row_positions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prepend a 1-based `row_position` and append a string `block` id that sorts in the same order.

    Each block is sorted within a single partition.
    """
    blocks = _range_partition(df.withColumn("one", F.lit(1)), [], order_by)
    block_id = F.lpad(F.col(_BLOCK).cast("string"), 10, "0").alias("block")
    return (
        _compute_block_running_sums(blocks, [], order_by, ["one"])
        .select(F.col("running_one").alias("row_position"), *df.columns, block_id)
        .sortWithinPartitions("block", "row_position")
    )


def greatest_before(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add `greatest_before`: the key's maximum `value_col` at a strictly lower `order_col`."""
    blocks = _range_partition(df, keys, [order_col])
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(*_PRECEDING_FRAME)
    )
    preceding_max = (
        blocks.groupBy(*keys, _BLOCK)
        .agg(F.max(value_col).alias(value_col))
        .select(
            *keys,
            _BLOCK,
            F.max(value_col).over(preceding_blocks).alias("greatest_before"),
        )
        .filter("greatest_before IS NOT NULL")
    )
    block_window = (
        Window.partitionBy(*keys, _BLOCK)
        .orderBy(order_col)
        .rangeBetween(*_PRECEDING_FRAME)
    )
    return (
        _join_block_offsets(blocks, preceding_max, keys)
        .withColumn(
            "greatest_before",
            F.greatest("greatest_before", F.max(value_col).over(block_window)),
        )
        .drop(_BLOCK)
    )


def _compute_block_running_sums(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    key_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    preceding_blocks = key_window.rowsBetween(*_PRECEDING_FRAME)
    all_blocks = key_window.rowsBetween(*_UNBOUNDED_FRAME)
    offsets = (
        blocks.groupBy(*keys, _BLOCK)
        .agg(*[F.sum(c).alias(c) for c in value_cols])
        .select(
            *keys,
            _BLOCK,
            F.count("*").over(all_blocks).alias("_n_blocks"),
            *[
                F.sum(c).over(preceding_blocks).alias(f"running_{c}")
                for c in value_cols
            ],
            *[F.sum(c).over(all_blocks).alias(f"total_{c}") for c in value_cols],
        )
        .filter("_n_blocks > 1")
        .drop("_n_blocks")
    )
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order_by)
    sum_exprs = {}
    for c in value_cols:
        running_sum, block_total = (
            F.sum(c).over(block_window.rowsBetween(*frame))
            for frame in (_CUMULATIVE_FRAME, _UNBOUNDED_FRAME)
        )
        sum_exprs[f"running_{c}"] = F.coalesce(f"running_{c}", F.lit(0)) + running_sum
        sum_exprs[f"total_{c}"] = F.coalesce(f"total_{c}", block_total)
    return _join_block_offsets(blocks, offsets, keys).withColumns(sum_exprs)


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to ensure both consumers see the same blocks.
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(_BLOCK, F.spark_partition_id()))


def _join_block_offsets(
    blocks: DataFrame, offsets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Each block is one file. Hash partitioning on block id would spread them unevenly over tasks.
    partitioned = blocks.repartitionById(max(len(blocks.inputFiles()), 1), _BLOCK)
    return partitioned.join(F.broadcast(offsets), [*keys, _BLOCK], "left")
