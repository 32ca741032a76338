"""Test exact segment matching and bit-parallel verification against full edit distance tables."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import best_substring_match
from tests.llm.samples import collect_by_id, documents, apply_random_edits, random_text
from txrisk.llm import decontamination
from txrisk.llm.edit_distance import Pattern
from txrisk.sources.literals import create_small_dataframe

ITEM_SCHEMA = "item_id long, text string"


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
@settings(database=None, deadline=None)
def test_bit_parallel_distance_matches_brute_force(pattern, text):
    assert Pattern(pattern).closest(text) == best_substring_match(pattern, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_finds_all_matches_within_max_edit_distance(spark, block_bytes):
    items = {n: random_text(5 + 4 * n, n, vocabulary=12) for n in range(12)}
    texts = {
        n: f"{random_text(n % 30, -n, 12)} {apply_random_edits(items[n % 12], n % 12 * n // 90, n)} {random_text(n % 4, n)}"
        for n in range(200)
    }
    expected = {
        (doc_id, item_id, distance, end)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        for distance, end in [best_substring_match(item.split(), text.split())]
        if distance <= len(item.split()) // 5
    }
    matches_df = decontamination.find_test_items(
        documents(spark, texts),
        create_small_dataframe(spark, items.items(), ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    assert sorted(matches_df.collect()) == sorted(expected)
    assert 100 < len({doc_id for doc_id, *_ in expected}) < 190


def test_handles_edge_case_texts_and_items(spark):
    item = "Which of these rivers is the longest, and where does it rise?"
    texts = {
        1: None,
        2: "",
        3: f"{random_text(80_000, 1)} {item.upper().replace(',', ' —')}",
        4: "yes " + item[:28],
        5: item[28:],
    }
    rows = [(7, item), (7, item), (None, item), (8, None), (9, ""), (10, "yes")]
    docs = documents(spark, texts)
    items_df = create_small_dataframe(spark, rows, ITEM_SCHEMA)
    report_df = decontamination.contamination_report(docs, items_df)
    assert collect_by_id(report_df, "item_ids") == {1: [], 2: [], 3: [7], 4: [], 5: []}
    cleaned_df = decontamination.drop_contaminated(docs, items_df)
    assert (cleaned_df.columns, set(collect_by_id(cleaned_df, "text"))) == (
        docs.columns,
        {1, 2, 4, 5},
    )
    assert decontamination.find_test_items(docs, items_df.limit(0)).isEmpty()
