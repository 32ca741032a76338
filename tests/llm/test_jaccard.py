"""Test the partitioned Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_id,
    documents,
    apply_random_edits,
    random_text,
    make_overlapping_texts,
)
from txrisk.llm import components, jaccard, overlap
from txrisk.llm.segments import cheapest_depths
from txrisk.sources.literals import create_small_dataframe


@pytest.mark.parametrize("threshold, width", [(0.8, 5), (0.5, 2)])
def test_groups_match_brute_force(spark, as_if_large, monkeypatch, threshold, width):
    monkeypatch.setattr(overlap, "TILE_SHINGLES", 1000)
    monkeypatch.setattr(overlap, "VISITING_SHINGLES", 1000)
    texts = make_overlapping_texts(seed=width)
    # Add pairs of varying length, with similarities on both sides of the threshold.
    for n in range(10, 160):
        base = random_text(n, 1000 + n)
        n_edits = round(n * (1 - threshold) / (1 + threshold) / width)
        texts |= {
            10_000 + n: base,
            20_000 + n: apply_random_edits(base, n_edits + n % 2, n),
        }
    groups_df = jaccard.near_duplicate_groups(documents(spark, texts), threshold, width)
    assert_same_rows(
        groups_df, brute_force.near_duplicate_groups(texts, threshold, width)
    )


def test_matches_at_exact_threshold_across_size_bands_and_keeps_first(spark):
    texts = {1: None, 2: "", 3: ""}
    for n in range(1, 60):
        texts[100 + n] = random_text(5 * n + 4, n)
        texts[200 + n] = random_text(4 * n + 4, n)
        texts[300 + n] = random_text(5 * n + 5, 1000 + n)
        texts[400 + n] = random_text(4 * n + 4, 1000 + n)
    docs = documents(spark, texts)
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_by_id(deduped_df, "text") == {
        n: text for n, text in texts.items() if n // 100 != 2
    }


def test_returns_all_similar_pairs_of_distinct_texts(spark):
    base = random_text(100, 1)
    texts = dict(
        enumerate(
            sorted(
                {apply_random_edits(base, n % 4, n, vocabulary=3) for n in range(60)}
            )
        )
    )
    expected = [
        (0, 99, 1.0),
        *brute_force.similar_pairs(brute_force.shingle_sets(texts)),
    ]
    pairs_df = jaccard.similar_pairs(documents(spark, texts | {99: texts[0].upper()}))
    assert sorted(pairs_df.collect()) == sorted(expected)
    assert len(expected) > 2 * len(texts)


def test_connected_components_handles_long_chains_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 50)
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((max(nodes[100:]), n) for n in nodes[100:]),
    ]
    components_df = components.connected_components(
        create_small_dataframe(spark, edges * 2, "one long, other long")
    )
    expected = brute_force.component_ids(nodes, edges)
    assert dict(components_df.collect()) == {
        node: label for node, label in expected.items() if label != node
    }


def test_allocates_depth_to_segments_with_fewest_candidates():
    first_level_costs = np.array([0, 900, 4, 0])
    second_level_costs = np.array([0, 0, 0, 3])
    assert cheapest_depths(first_level_costs, second_level_costs, total=5).tolist() == [
        2,
        0,
        2,
        1,
    ]
