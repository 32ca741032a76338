"""Tests that doubles of any magnitude can be split into integer digits and reconstructed losslessly."""

import math
import random

import pytest

from txrisk.functions.digits import Digits
from txrisk.sources.literals import create_small_dataframe


def make_value_df(spark, values):
    return create_small_dataframe(spark, zip(values), "value double")


def build_digits(df) -> Digits:
    return Digits.of(
        "value", dict(df.groupBy(Digits.exponent("value")).count().collect())
    )


def test_doubles_round_trip_exactly(spark):
    rng = random.Random(0)
    powers = [2.0**exponent for exponent in (-1074, -1022, -40, 0, 1, 53, 64, 1023)]
    neighbours = [
        math.nextafter(power, direction)
        for power in powers[1:]
        for direction in (0, math.inf)
    ]
    random_values = [
        math.ldexp(rng.uniform(-1, 1), rng.randint(-1000, 1024)) for _ in range(10)
    ]
    df = make_value_df(
        spark, [*powers, *neighbours, *random_values, 0.0, math.inf, None]
    )
    digits = build_digits(df)
    pairs = df.selectExpr("value", digits.join_sql(digits.split_sql())).collect()
    assert [reconstructed for _, reconstructed in pairs] == [
        value for value, _ in pairs
    ]


@pytest.mark.parametrize(
    "values, n_digits", [([0.01, 19.99, 1e6] * 1000, 2), ([None], 0)]
)
def test_monetary_amounts_use_two_digits_and_sum_exactly(spark, values, n_digits):
    df = make_value_df(spark, values)
    digits = build_digits(df)
    total = df.selectExpr(
        digits.join_sql([f"sum({sql})" for sql in digits.split_sql()])
    )
    assert len(digits.split_sql()) == n_digits
    assert total.first()[0] == pytest.approx(math.fsum(filter(None, values)), rel=1e-15)
