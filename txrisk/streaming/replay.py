"""Replay a stored table into a stream's input directory in chronological order."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.settings import utc
from txrisk.sources import parquet


def replay_in_batches(
    df: DataFrame,
    landing_dir: str,
    cutoffs: Sequence[datetime],
    time_col: str = "arrived_at",
) -> Iterator[None]:
    """Append `df` to `landing_dir` in batches split at `cutoffs`, yielding after each write.

    Cutoffs are exclusive upper bounds. Rows with a null `time_col` go in the first batch.
    """
    for start, end in pairwise([None, *cutoffs, None]):
        batch_df = df if start is None else df.filter(F.col(time_col) >= start)
        batch_df = (
            batch_df
            if end is None
            else batch_df.filter(F.col(time_col).isNull() | (F.col(time_col) < end))
        )
        parquet.write(batch_df, landing_dir, "append")
        yield


def compute_batch_cutoffs(
    df: DataFrame, num_batches: int, time_col: str = "arrived_at"
) -> list[datetime]:
    """Return timestamps that split `df` into batches of roughly equal size."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    (cutoffs,) = df.agg(
        F.percentile_approx(F.unix_micros(time_col), quantiles, 30 * num_batches)
    ).first()
    return [
        utc("1970-01-01") + timedelta(microseconds=cutoff)
        for cutoff in sorted(set(cutoffs or []))
    ]
