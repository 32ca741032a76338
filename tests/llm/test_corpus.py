"""Test that documents are deduplicated by id without shuffling rows whose id is unique."""

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import collect_by_id, documents, random_text
from txrisk import skew
from txrisk.llm.corpus import deduplicate_by_key
from txrisk.session import session_defaults

TEXTS = {n: random_text(5, n) for n in range(300)} | {300: None, 301: ""}


def count_shuffled_rows(plan) -> int:
    """Count the shuffle records written by all exchanges in an executed plan."""
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    if plan.nodeName() != "Exchange":
        return child_total
    return child_total + plan.metrics().apply("shuffleRecordsWritten").value()


@pytest.mark.parametrize("filter_words", [1, skew.FILTER_WORDS])
def test_keeps_min_text_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(skew, "FILTER_WORDS", filter_words)
    docs = documents(spark, TEXTS).withColumns(
        {"word": F.lit("extra"), "bits": F.lit(None)}
    )
    deduped_df = deduplicate_by_key(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_by_id(deduped_df, "text") == TEXTS


def test_shuffles_only_rows_with_duplicate_ids(spark, as_if_large):
    with session_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduped_df = deduplicate_by_key(documents(spark, TEXTS))
        assert len(deduped_df.collect()) == len(TEXTS)
    assert (
        2 <= count_shuffled_rows(deduped_df._jdf.queryExecution().executedPlan()) <= 4
    )
