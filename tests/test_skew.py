"""Tests for salting skewed keys and computing running totals across partition boundaries."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_query_plan
from tests.rows import make_df
from txrisk import skew
from txrisk.operators.running import greatest_before, with_running_totals
from txrisk.schemas import BIGINT, struct
from txrisk.skew import SALT, BusyKeys, join_by_key

NUMBERS_SCHEMA = struct(key=BIGINT, place=BIGINT, value=BIGINT)


@pytest.fixture
def rows(spark):
    """Return skewed data: 400 rows for key 0, 100 for key 1, and one each for 100 other keys."""
    key_expr = "CASE WHEN id < 400 THEN 0 WHEN id < 500 THEN 1 ELSE id END AS key"
    return spark.range(600).selectExpr("id AS transaction_id", key_expr)


def test_hot_key_is_salted_in_proportion_to_row_count(rows, as_if_large):
    hot_keys = BusyKeys.of(rows, ["key"])
    groups = (
        hot_keys.salted(rows, ["transaction_id"]).groupBy("key", SALT).count().collect()
    )
    assert sorted(hot_keys.salts.collect()) == [(0, 20), (1, 5)]
    assert len(groups) == 20 + 5 + 100
    assert max(count for _, _, count in groups) < 40


def test_hot_key_limit_keeps_most_frequent_keys(rows, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BUSY_KEYS", 1)
    assert BusyKeys.of(rows, ["key"]).salts.collect() == [(0, 20)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_matches_plain_join_when_table_is_too_large_to_broadcast(
    spark, rows, as_if_large, how
):
    lookup_df = spark.range(0, 700, 2).selectExpr("id AS key", "id * 3 AS value")
    joined_df = join_by_key(rows, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert_same_rows(joined_df, rows.join(lookup_df, "key", how))


def test_small_table_join_avoids_shuffle(spark, rows):
    joined_df = join_by_key(rows, spark.range(5).toDF("key"), ["key"])
    assert "hashpartitioning" not in get_query_plan(joined_df)


def test_large_anti_join_avoids_shuffling_most_rows(spark, as_if_large, monkeypatch):
    # A 64-bit filter produces many false positives and treats null keys as matching each other.
    monkeypatch.setattr(skew, "FILTER_WORDS", 1)
    df = spark.range(400).selectExpr("id AS value", "nullif(id, 0) AS key")
    excluded_keys_df = spark.range(20).selectExpr("nullif(id, 0) AS key")
    unshuffled_df, shuffled_df, null_key_df = skew.anti_join_parts(
        df, excluded_keys_df, "key"
    )
    assert "hashpartitioning" not in get_query_plan(unshuffled_df)
    assert 0 < shuffled_df.count() < unshuffled_df.count()
    actual_df = unshuffled_df.unionByName(shuffled_df).unionByName(null_key_df)
    assert_same_rows(actual_df, df.join(excluded_keys_df, "key", "left_anti"))


def test_running_totals_carry_across_blocks(spark, as_if_large):
    rng, expected = random.Random(0), []
    for key, size in ((1, 200), (2, 1), (3, 40)):
        values = [rng.randint(-5, 9) for _ in range(size)]
        for position, (value, running_total) in enumerate(
            zip(values, accumulate(values))
        ):
            totals = {"running_value": running_total, "total_value": sum(values)}
            expected.append({"key": key, "place": -position, "value": value, **totals})
    actual_df = with_running_totals(
        make_df(spark, expected, NUMBERS_SCHEMA), ["key"], [F.desc("place")], ["value"]
    )
    assert_same_rows(actual_df, expected)


def test_greatest_before_excludes_rows_tied_on_order_column(spark, as_if_large):
    rng = random.Random(1)
    key_positions = [(rng.choice([1, 1, 2]), rng.randrange(80)) for _ in range(200)]
    rows = [
        {"key": key, "place": pos, "value": pos + rng.randrange(30)}
        for key, pos in key_positions
    ]

    def get_preceding_max(row):
        same_key_rows = [other for other in rows if other["key"] == row["key"]]
        return max(
            (
                other["value"]
                for other in same_key_rows
                if other["place"] < row["place"]
            ),
            default=None,
        )

    actual_df = greatest_before(
        make_df(spark, rows, NUMBERS_SCHEMA), ["key"], "place", "value"
    )
    assert_same_rows(
        actual_df, [row | {"greatest_before": get_preceding_max(row)} for row in rows]
    )
