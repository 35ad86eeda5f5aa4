"""Distributed connected components for graphs too large for one machine.

Large-star and small-star steps alternate (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014), and each task also contracts the edges in its own partition. Edges are partitioned by both endpoints,
so partition size is bounded regardless of the size or shape of a component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.llm.joins import salted_join, hint_sort_merge
from chicane.llm.workspace import Workspace

EDGE_TYPE = "node long, parent long"
_EDGE_BATCH_SIZE = 1 << 20


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while not np.array_equal(*(endpoint_roots := root[endpoint_indices])):
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while not np.array_equal(grandparents := root[root], root):
            root = grandparents
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]})


def contract_edges(blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract batches of edges, given as 2 x n arrays, into stars rooted at their smallest node, preserving connectivity."""
    buffer, num_edges = [], 0
    for block in blocks:
        buffer.append(block)
        num_edges += block.shape[1]
        if num_edges >= _EDGE_BATCH_SIZE:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(
        hint_sort_merge(edges), grandparents, "parent", spread_by="node", how="left"
    )
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Run a small-star step. A node has at most one parent per contracted edge batch, so the join has no hot key."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = hint_sort_merge(edges).join(_min_parents(edges), "node")
    return joined.select(child.alias("node"), F.col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, is_parent)"
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("parents") + F.max("is_parent")).alias("roles")
    )
    return not role_counts.filter("roles > 1").count()


def connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = _EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two long columns. Edge direction, duplicates, self-loops and rows with a null are ignored.
    A larger ``edges_per_task`` needs fewer iterations. The result is backed by a table in ``workspace``.
    """
    edges = workspace.table(edges.toDF("node", "parent").dropna())
    num_partitions = edges.count() // edges_per_task + 1
    while True:
        edges = workspace.table(
            edges.distinct()
            .coalesce(num_partitions)
            .mapInArrow(_contract_partition, EDGE_TYPE)
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _small_star(workspace.table(_large_star(edges)))
