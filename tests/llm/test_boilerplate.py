"""Test that a line is removed if and only if it appears on enough distinct sites."""

import random

import pytest

from tests.compare import get_query_plan
from tests.llm import brute_force
from tests.llm.samples import collect_by_id, documents
from txrisk.llm.boilerplate import remove_boilerplate


@pytest.mark.parametrize("sketch_bits", [4, 12])
def test_result_is_exact_even_with_coarse_sketch(spark, as_if_large, sketch_bits):
    rng = random.Random(0)
    sites = {n: f"site {n % 150}" for n in range(300)}
    texts = {
        n: "\n".join(f"line {k}" for k in range(100) if rng.random() < k / 150)
        for n in sites
    }
    cleaned_df = remove_boilerplate(
        documents(spark, texts, sites), "source", 60, sketch_bits
    )
    assert collect_by_id(cleaned_df, "text") == brute_force.without_boilerplate(
        texts, sites, 60
    )
    assert "Python" not in get_query_plan(cleaned_df)


def test_counts_distinct_sites_not_occurrences(spark):
    footer = "our own footer\n" * 5
    long_text = "\n".join(map(str, range(50_000)))
    texts = {
        1: f"{footer}Share this\n\nfirst",
        2: " Share this\r\n\nsecond\nShare this",
        3: "Share this",
        4: None,
        5: "",
        6: f"{footer}{long_text}\nShare this",
    }
    docs = documents(spark, texts, {1: "a", 2: "", 3: None, 4: "b", 5: "c", 6: "a"})
    cleaned_df = remove_boilerplate(docs, min_sites=3, count_as="n_removed")
    expected = {
        1: f"{footer}\nfirst",
        2: "\nsecond",
        3: "",
        4: None,
        5: "",
        6: footer + long_text,
    }
    assert collect_by_id(cleaned_df, "text") == expected
    assert collect_by_id(cleaned_df, "n_removed") == {
        1: 1,
        2: 2,
        3: 1,
        4: 0,
        5: 0,
        6: 1,
    }
    assert cleaned_df.columns == docs.columns
    assert set(collect_by_id(cleaned_df, "line_no").values()) == {"extra"}
    keep_whole_texts_df = remove_boilerplate(docs, min_sites=3, spare_whole_texts=True)
    assert collect_by_id(keep_whole_texts_df, "text") == expected


def test_preserves_only_texts_fully_duplicated_across_enough_sites(spark, as_if_large):
    duplicates = {
        1: "Home\nShare this",
        2: " Home \r\n\n\tShare this\n",
        3: "Home\nShare this",
    }
    unique = {4: "Share this\nHome", 5: "Home\nHome\nShare this"}
    on_two_sites = dict.fromkeys([6, 7, 8], "Home")
    sites = {1: "a", 2: "b", 3: None, 4: "a", 5: "b", 6: "a", 7: "a", 8: "b"}
    docs = documents(spark, duplicates | unique | on_two_sites, sites)
    cleaned_df = remove_boilerplate(
        docs, min_sites=3, count_as="n_removed", spare_whole_texts=True
    )
    assert collect_by_id(cleaned_df, "text") == duplicates | dict.fromkeys(
        unique | on_two_sites, ""
    )
    assert collect_by_id(cleaned_df, "n_removed") == {
        1: 0,
        2: 0,
        3: 0,
        4: 2,
        5: 3,
        6: 1,
        7: 1,
        8: 1,
    }
