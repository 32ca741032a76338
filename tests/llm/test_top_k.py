"""Tests that histogram-based top-k selection matches a full sort of the scores."""

import random
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm import brute_force
from txrisk.llm.top_k import quantise_embeddings, top_inner_products
from txrisk.sources.literals import create_small_dataframe


def assert_matches_brute_force(
    spark, embeddings: dict, query_ids: list[int], k: int, **options
) -> None:
    rows = [*embeddings.items(), *list(embeddings.items())[:2], (None, [1.0])]
    df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).coalesce(3)
    vectors = quantise_embeddings(
        df.withColumns({"vector": F.lit(1), "score": F.lit("extra")})
    )
    actual = top_inner_products(
        vectors, vectors.filter(vectors.vec_id.isin(query_ids)), k, **options
    )
    assert_same_rows(actual, brute_force.top_inner_products(embeddings, query_ids, k))


@pytest.mark.parametrize("options", [{}, {"n_bins": 16, "block_rows": 20}])
def test_breaks_ties_by_smallest_id_with_many_duplicate_vectors(spark, options):
    rng = random.Random(0)
    embeddings = {
        7 * n
        - 900: (
            [0.5, -0.25, 0.75] if n % 3 == 0 else [rng.gauss(0, 0.3) for _ in range(3)]
        )
        for n in range(600)
    }
    embeddings[5] = [0.0, 0.0, 0.0]
    assert_matches_brute_force(
        spark, embeddings, [5, *list(embeddings)[::20]], 10, **options
    )


@pytest.mark.parametrize("k", [1, 20])
def test_handles_edge_case_vectors_and_ids(spark, k):
    invalid = [None, [None, 1.0], [nan, 1.0], [inf, 1.0], [-inf, 1.0]]
    valid = [
        [],
        [1.0],
        [-0.0001, 2.0],
        [1.0, 2.0, 3.0],
        [1e30, 1.0],
        [-1e30, 1.0],
        [1e6, 1e6],
    ]
    embeddings = dict(enumerate(invalid + valid)) | {-(2**63): [1.0], 2**63 - 1: [1.0]}
    assert_matches_brute_force(spark, embeddings, list(embeddings), k)
