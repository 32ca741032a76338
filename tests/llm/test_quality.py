"""Tests for gradient-boosted trees and the text quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import collect_by_id, documents, random_text
from txrisk.llm import quality
from txrisk.llm.boosting import BoostingParams, fit_trees, sigmoid
from txrisk.llm.corpus import select_texts
from txrisk.llm.labelled import training_sample
from txrisk.sources.literals import create_small_dataframe


def test_trees_learn_circular_boundary_and_scores_match_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (np.hypot(rows[:, 0], rows[:, 1]) > 1.2).astype(int)
    trees = fit_trees(rows[:3000], labels[:3000], BoostingParams(n_trees=40))
    assert np.mean((trees.probabilities(rows[3000:]) > 0.5) == labels[3000:]) > 0.96

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    tree_arrays = list(zip(trees.features, trees.thresholds, trees.leaves))
    margins = [
        trees.base_margin + sum(traverse_tree(row, *tree) for tree in tree_arrays)
        for row in rows[:20]
    ]
    assert trees.probabilities(rows[:20]) == pytest.approx(sigmoid(np.array(margins)))


def test_text_statistics_are_computed_per_document():
    statistics = quality.text_statistics(
        pa.array(["go", "go go go go Stop!", "", None])
    )
    expected = {
        "mean_word_bytes": 13 / 5,
        "distinct_words": 2 / 5,
        "commonest_word": 4 / 5,
        "echoed_words": 3 / 5,
        "repeated_triples": 1 / 5,
        "exclamation_bytes": 1 / 17,
        "capital_word_starts": 1 / 5,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[2:].any() for values in statistics.values())


def test_unseen_low_quality_text_scores_low_even_with_long_clean_prefix(spark):
    transforms = [
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:4] * 50,
    ]
    texts = {n: transforms[n % 5](random_text(20 + n, n)) for n in range(300)}
    labels = [(n, int(n % 5 < 2)) for n in range(0, 300, 2)]
    texts |= {
        -1: None,
        -2: "",
        -3: f"{random_text(5000, 1)} {random_text(60_000, 2).upper()}",
    }
    docs = documents(spark, texts)
    trees = quality.fit_quality(
        docs, create_small_dataframe(spark, labels, "doc_id long, quality int")
    )
    scores = collect_by_id(quality.score_quality(docs, trees), "score")
    assert [scores[n] > 0.5 for n in range(300)] == [n % 5 < 2 for n in range(300)]
    assert 0 <= scores[-1] == scores[-2] <= 1
    assert scores[-3] < 0.5


def test_training_sample_is_bounded_and_skips_invalid_labels(spark):
    texts = select_texts(documents(spark, dict.fromkeys(range(50), "text")))
    rows = [(0, None), (1, 2), (2, 0), (2, 1), (None, 1), (99, 1)]
    rows += [(n, 1) for n in range(3, 50)] * 2
    labels = create_small_dataframe(spark, rows, "doc_id long, quality int")
    assert set(
        collect_by_id(training_sample(texts, labels, "quality", 99), "label")
    ) == set(range(3, 50))
    assert training_sample(texts, labels, "quality", 7).count() == 7
