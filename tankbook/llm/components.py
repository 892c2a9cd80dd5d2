"""Distributed connected components for graphs that need not fit on a single machine.

Each round first contracts the components within each bounded batch of edges, then runs a large-star
and a small-star step across batches (Kiveris et al., 2014), which need only a minimum per node and
a join. The number of rounds grows with the logarithm of a component's size, not with its diameter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tankbook.partitioning import join_lookup
from tankbook.shipping import register_module_by_value
from tankbook.sources.scratch import materialize

register_module_by_value(__name__)


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two long columns. Roots and nodes with only self-loops are omitted.
    """
    edges = edges.toDF("a", "b").filter("a <> b")
    edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    while True:
        edges = materialize(edges, "links")
        batches = edges.repartition(1 + edges.count() // links_per_task)
        edges = materialize(
            batches.mapInArrow(_contract_local_edges, "node long, root long"), "stars"
        )
        if _is_star_forest(edges):
            return edges.distinct()
        edges = _small_star(_large_star(edges))


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to its local component's minimum."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(
        np.concatenate(endpoints, axis=1), return_inverse=True
    )
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    is_child = root != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_child], "root": nodes[root[is_child]]})


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    neighbours = _symmetrize_edges(edges).groupBy("node")
    neighbours = neighbours.agg(
        F.min("other").alias("low"), F.max("other").alias("high")
    )
    return neighbours.filter("low < node AND low <> high").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("smallest")
    )
    joined = join_lookup(
        edges.withColumnRenamed("root", "via"), min_neighbours, ["via"], "left"
    )
    return joined.select("node", coalesce("smallest", "via").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = join_lookup(edges, min_neighbours, ["node"])
    return joined.select(node.alias("node"), col("smallest").alias("root")).distinct()
