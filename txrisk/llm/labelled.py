"""Holdout splitting and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FOLDS = 5


def is_held_out() -> Column:
    """Return a predicate matching the fifth of `doc_id`s held out for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0


def training_sample(
    texts: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Deterministically sample up to `max_rows` documents as `doc_id`, `text` and `label`.

    Valid labels in `label_col` are 0 and 1. Other values are ignored, and documents with
    conflicting labels are excluded.
    """
    label = F.col(label_col).try_cast("double")
    sampled = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return texts.join(F.broadcast(sampled.select("doc_id", "label")), "doc_id")
