"""Tests that source mixing meets its targets, applies the length preference and is deterministic."""

from collections import Counter

import pytest

from tests.llm.samples import collect_by_id, documents, random_text
from txrisk.llm import mixing
from txrisk.sources.literals import create_small_dataframe

WEIGHT_SCHEMA = "source string, weight double"


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = dict(enumerate(["\U0001f600", None, "b", "￮", "B", "", "a"]))
    weights = mixing.cyclic_weights(
        documents(spark, dict.fromkeys(sources), sources), (5, 2, 1)
    )
    expected = {"": 5, "B": 2, "a": 1, "b": 5, "￮": 2, "\U0001f600": 1, None: 5}
    assert dict(weights.collect()) == expected


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, as_if_large):
    names = ["a"] * 10 + ["b"] * 60 + [None] * 130 + ["unweighted"] * 20
    sources = dict(enumerate(names))
    texts = {n: random_text(10, n) for n in range(len(names))}
    sources = sources | {-1: "empty", -2: "b"}
    texts = texts | {-1: None, -2: " "}
    weights = create_small_dataframe(
        spark, [("a", 5.0), ("b", 2.0), (None, 1.0), ("empty", 9.0)], WEIGHT_SCHEMA
    )
    docs = documents(spark, texts, sources)
    plan = mixing.plan_mix(docs, weights, total_share=1.5)

    targets = {"a": 200, "b": 1200, None: 1900, "unweighted": 0, "empty": 0}
    sampled_words = Counter()
    for row in plan.collect():
        assert row.target == pytest.approx(targets[row.source])
        assert row.copies in ({0} if not row.size * row.target else {1, 2})
        sampled_words[row.source] += row.size * row.copies
    assert sampled_words == Counter(targets)

    copies = collect_by_id(plan, "copies")
    repartitioned_plan = mixing.plan_mix(docs.repartition(5), weights, total_share=1.5)
    assert collect_by_id(repartitioned_plan, "copies") == copies
    mixed = mixing.apply_mix(docs, plan).select("doc_id", "copy", "copies").collect()
    assert sorted(mixed) == [
        (n, k + 1, "extra") for n in sorted(copies) for k in range(copies[n])
    ]


@pytest.mark.parametrize("preference", [0.0, 1.0])
def test_inclusion_odds_follow_length_preference(spark, preference):
    texts = {n: "word " * (1 + 3 * (n % 2)) for n in range(8000)}
    weights = create_small_dataframe(spark, [(None, 1.0)], WEIGHT_SCHEMA)
    plan = mixing.plan_mix(
        documents(spark, texts), weights, 0.5, length_preference=preference
    )
    sampled = Counter(row.size for row in plan.collect() if row.copies)
    short_odds, long_odds = (sampled[size] / (4000 - sampled[size]) for size in (1, 4))
    assert abs(sampled[1] + 4 * sampled[4] - 10_000) <= 2
    assert long_odds / short_odds == pytest.approx(4**preference, rel=0.15)
