"""Test that De Bruijn graph compaction removes exactly the words in previously seen windows."""

import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_id,
    documents,
    random_text,
    make_overlapping_texts,
)
from txrisk.llm import debruijn
from txrisk.llm.anchors import UnitHashes
from txrisk.llm.arrays import window_hashes
from txrisk.llm.words import Words


@pytest.mark.parametrize("window", [3, 20])
def test_word_removal_matches_brute_force(spark, as_if_large, window):
    texts = make_overlapping_texts(seed=window)
    deduped_df = debruijn.remove_repeated_words(documents(spark, texts), window)
    assert_same_rows(deduped_df, brute_force.remove_repeated_words(texts, window))


def test_non_branching_path_forms_single_span(spark):
    prefix = random_text(300, 1)
    left = random_text(50, 2)
    right = random_text(50, 3)
    texts = {1: f"so {prefix} {left}", 2: f"{prefix} {left}", 3: f"{prefix} {right}"}
    texts[4] = texts[3]
    assert sorted(debruijn.repeated_spans(documents(spark, texts)).collect()) == [
        (2, 0, 300, 1, 1),
        (2, 281, 69, 1, 282),
        (3, 0, 300, 1, 1),
        (4, 0, 300, 1, 1),
        (4, 281, 69, 3, 281),
    ]


def test_detects_hash_collisions_against_source_text(spark, monkeypatch):
    def collide_on_seed_zero(texts, seed):
        words = Words.between_spaces(texts)
        return UnitHashes(words.hashes(seed) * bool(seed), words.bounds)

    monkeypatch.setattr(debruijn, "_word_units", collide_on_seed_zero)
    docs = documents(
        spark, {1: random_text(30, 1), 2: random_text(30, 2), 3: random_text(30, 1)}
    )
    assert collect_by_id(debruijn.remove_repeated_words(docs), "n_removed") == {
        1: 0,
        2: 0,
        3: 30,
    }


def test_tolerates_unrelated_node_collisions_under_every_seed(spark, monkeypatch):
    monkeypatch.setattr(
        debruijn, "window_hashes", lambda *args: window_hashes(*args) >> 61
    )
    texts = {n: random_text(100, n % 30) for n in range(60)}
    deduped_df = debruijn.remove_repeated_words(documents(spark, texts))
    assert_same_rows(deduped_df, brute_force.remove_repeated_words(texts, 20))
