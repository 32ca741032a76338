"""Test that joins skewed by a common passage or a large duplicate group are split across tasks."""

import re
from collections import Counter

import pytest

from tests.llm.samples import DOCUMENT_SCHEMA, collect_by_id, random_text
from txrisk.llm import debruijn, jaccard
from txrisk.session import session_defaults
from txrisk.sources import parquet
from txrisk.sources.literals import create_small_dataframe
from txrisk.sources.workspace import materialize

N_COPIES = 6_000

# Lower the AQE thresholds so that partitions of a few kilobytes can count as skewed.
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


def make_skewed_corpus(spark, *extra_texts):
    """Build a corpus of `N_COPIES` identical texts, 100 duplicate pairs and `extra_texts`."""
    texts = [
        *[random_text(20, 0)] * N_COPIES,
        *(random_text(20, 1 + n // 2) for n in range(200)),
        *extra_texts,
    ]
    df = create_small_dataframe(
        spark, [(n, text, None) for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )
    return materialize(df.repartition(8))


@pytest.fixture
def split_keys(spark, as_if_large, monkeypatch):
    """Record the first join key of each skew join executed while computing a working table."""
    keys, original_write = set(), parquet.write

    def record_keys_and_write(df, path):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        keys.update(re.findall(r"Join\(skew=true\) \[(\w+)#", plan))
        original_write(df, path)

    monkeypatch.setattr(parquet, "write", record_keys_and_write)
    with session_defaults(spark, SMALL_PARTITION_CONF):
        yield keys


def test_common_passage_triggers_skew_join(spark, split_keys):
    n_removed = collect_by_id(
        debruijn.remove_repeated_words(make_skewed_corpus(spark)), "n_removed"
    )
    assert sum(n_removed.values()) == 20 * (N_COPIES - 1 + 100)
    assert "anchor" in split_keys


def test_large_exact_and_near_duplicate_groups_trigger_skew_joins(spark, split_keys):
    docs = make_skewed_corpus(
        spark, *(f"{random_text(20, 999)} end{n}" for n in range(N_COPIES))
    )
    group_sizes = Counter(
        collect_by_id(jaccard.near_duplicate_groups(docs), "component_id").values()
    )
    assert Counter(group_sizes.values()) == {N_COPIES: 2, 2: 100}
    assert {"sha", "signature", "list", "component_id"} <= split_keys
