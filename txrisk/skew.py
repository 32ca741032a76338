"""Skew handling for aggregations and joins where one key may hold a large share of the rows.

Two session settings control the thresholds. They affect the query plan but never the result:

- `spark.txrisk.busyRows`: a key with more rows is a hot key and is split across tasks.
- `spark.txrisk.broadcastRows`: a table with more rows is never broadcast.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txrisk.sources.literals import create_small_dataframe
from txrisk.sources.workspace import materialize

log = logging.getLogger(__name__)

SALT = "_salt"

# Hot keys are ranked by row count, so any key beyond this limit has under 1/100,000 of the rows.
MAX_BUSY_KEYS = 100_000

# Maximum size of a `KeyFilter` bitmap, in 64-bit words.
FILTER_WORDS = 1 << 22


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.txrisk.busyRows", "100000"))


def get_broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.txrisk.broadcastRows", "1000000"))


@dataclass(frozen=True)
class BusyKeys:
    """A table's hot keys (too many rows for a single task), capped at `MAX_BUSY_KEYS`.

    Each key gets one salt per `get_hot_key_threshold` rows, so task size stays bounded as the
    key grows. The instance is falsy if there are no hot keys.
    """

    keys: list[str]
    salts: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "BusyKeys":
        hot_keys_df = (
            rows.groupBy(*keys)
            .count()
            .filter(F.col("count") > get_hot_key_threshold(rows.sparkSession))
        )
        return cls.among(
            rows, keys, hot_keys_df.orderBy(F.desc("count")).take(MAX_BUSY_KEYS)
        )

    @classmethod
    def among(
        cls, rows: DataFrame, keys: Sequence[str], counts: Sequence[Row]
    ) -> "BusyKeys":
        """Build from precomputed `counts`: the `keys` and `count` of each hot key in `rows`."""
        spark = rows.sparkSession
        if len(counts) >= MAX_BUSY_KEYS:
            log.warning("only the %d busiest values of %s are split", len(counts), keys)
        threshold = get_hot_key_threshold(spark)
        schema = rows.select(*keys).schema.add("_salts", "long")
        salt_counts = [
            (*(row[key] for key in keys), -(-row["count"] // threshold))
            for row in counts
        ]
        return cls(
            list(keys),
            create_small_dataframe(spark, salt_counts, schema) if salt_counts else None,
        )

    def __bool__(self) -> bool:
        return self.salts is not None

    def only(self, rows: DataFrame) -> DataFrame:
        return self._with_salts(rows).dropna(subset="_salts").drop("_salts")

    def split(self, rows: DataFrame, name: str, bucket: Column) -> DataFrame:
        """Add column `name`, set to `bucket` for rows with a hot key and -1 otherwise."""
        value = F.when(F.col("_salts").isNotNull(), bucket).otherwise(-1)
        return self._with_salts(rows).withColumn(name, value).drop("_salts")

    def salted(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add a `SALT` column, hashed from `spread_by` to stay deterministic on task retries."""
        return self.split(rows, SALT, F.pmod(F.xxhash64(*spread_by), "_salts"))

    def for_each_salt(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once for every `SALT` value that `salted` can assign to its key."""
        salts = F.expr("explode(coalesce(sequence(0, _salts - 1), array(-1)))")
        return self._with_salts(lookup_df).withColumn(SALT, salts).drop("_salts")

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        if not self:
            return rows.withColumn("_salts", F.lit(None).cast("bigint"))
        return rows.join(F.broadcast(self.salts), self.keys, "left")


@dataclass(frozen=True)
class KeyFilter:
    """A single-hash Bloom filter that can be broadcast regardless of the number of keys.

    Splits a table into possible matches and definite non-matches without a shuffle. The bitmap
    is materialized in `words`, which has at most `FILTER_WORDS` rows.
    """

    key: str
    words: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, key: str) -> "KeyFilter":
        word_index, bit_mask = cls._place(key)
        bitmap_df = keys_df.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
        return cls(key, materialize(bitmap_df))

    def possible(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, bit_mask = self._place(self.key)
        is_bit_set = (word_index == self.words["word"]) & (
            bit_mask.bitwiseAND(self.words["bits"]) != 0
        )
        return rows.join(F.broadcast(self.words), is_bit_set, how)

    @staticmethod
    def _place(key: str) -> tuple[Column, Column]:
        word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(FILTER_WORDS))
        return word_index, F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")


def fits_broadcast(df: DataFrame) -> bool:
    """Check if `df` is small enough to broadcast. Assumes narrow rows and triggers a count."""
    return df.count() <= get_broadcast_row_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the narrow table `df` if it is small enough.

    Intended for joins on a key that is unique on both sides, where a shuffle has no skew.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def semi_join(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join the wide `rows` with the materialized `keys_df` on a `key` unique on both sides.

    If `keys_df` is too large to broadcast, a `KeyFilter` drops most non-matching rows before the
    shuffle.
    """
    if fits_broadcast(keys_df):
        return rows.join(F.broadcast(keys_df), key, "left_semi")
    return KeyFilter.of(keys_df, key).possible(rows).join(keys_df, key, "left_semi")


def anti_join_parts(rows: DataFrame, keys_df: DataFrame, key: str) -> list[DataFrame]:
    """Anti-join the wide `rows` with `keys_df` on `key`, returning disjoint DataFrames to union.

    Both inputs should be materialized. If `keys_df` is too large to broadcast, a `KeyFilter`
    passes most rows without a shuffle. For the remaining candidates only the keys are joined,
    and full rows are then fetched for the few false positives.
    """
    if fits_broadcast(keys_df):
        return [rows.join(F.broadcast(keys_df), key, "left_anti")]
    key_filter = KeyFilter.of(keys_df, key)
    candidates_df = key_filter.possible(rows)
    false_positives_df = materialize(
        candidates_df.select(key).join(keys_df, key, "left_anti")
    )
    null_key_df = candidates_df.filter(F.col(key).isNull())
    return [
        key_filter.ruled_out(rows),
        semi_join(candidates_df, false_positives_df, key),
        null_key_df,
    ]


def join_by_key(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("transaction_id",),
) -> DataFrame:
    """Join `rows` with a narrow per-key lookup table (inner, left, left semi or left anti).

    `lookup_df` should be materialized. If it is small, it is broadcast to avoid shuffling `rows`.
    Otherwise both sides are shuffled, with hot keys salted by `spread_by`.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    hot_keys = BusyKeys.of(rows, keys)
    salted_df = hot_keys.salted(rows, spread_by)
    return salted_df.join(hot_keys.for_each_salt(lookup_df), [*keys, SALT], how).drop(
        SALT
    )
