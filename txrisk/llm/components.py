"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation followed by a join, so adjacency lists are never collected,
and a chain of any length converges in a logarithmic number of rounds. To save rounds, each task
first contracts a bounded partition of the edges into stars.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.sources.workspace import materialize

LINKS_PER_TASK = 100_000


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `doc_id` to its `component_id`, the smallest reachable ID. Root nodes are omitted.

    `pairs` is an undirected edge list with two ID columns and may contain duplicates.
    """
    pairs = materialize(pairs)
    partitioned = pairs.repartition(1 + pairs.count() // LINKS_PER_TASK)
    edges = partitioned.mapInArrow(_local_stars, "high long, low long")
    while True:
        edges = materialize(edges.filter("high != low").distinct())
        nodes = _neighbourhoods(edges)
        if nodes.filter("least < node AND degree > 1").isEmpty():
            return edges.toDF("doc_id", "component_id")
        edges = _small_star(materialize(_large_star(edges, materialize(nodes))))


def _local_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node to the smallest node reachable within this partition."""
    endpoints = [
        np.array([col.to_numpy() for col in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    (src, dst), root = node_indices.reshape(2, -1), np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"high": nodes, "low": nodes[root]})


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each `node`, its `degree` and `least`, the minimum of itself and its neighbours."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return edges.join(nodes, F.col("low") == F.col("node")).selectExpr(
        "high", "least AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(edges.groupBy("high").agg(F.min("low").alias("least")))
    rewired_edges = edges.join(min_neighbours, "high").select("low", "least")
    return min_neighbours.union(rewired_edges).toDF("high", "low")
