"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.rows import Materializer
from stationcast.runtime import broadcast_if_small

# Approximate number of edges that a task contracts at once.
EDGES_PER_BATCH = 500_000


def connected_components(edges_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Return (node, root) for each non-root node in ``edges_df`` (a, b), where root is its component's smallest node.

    Node IDs are 64-bit. In each iteration a node hooks to its smallest neighbour and shortcuts to that neighbour's
    parent, and all other edges are rewired to the parents of their endpoints (Liu and Tarjan, 2019). The iteration
    count is logarithmic in component size. No step collects an adjacency list, so even a node with a third of all
    edges is just an ordinary lookup key.
    """
    while True:
        contracted_df = materializer(
            edges_df.select("a", "b").mapInArrow(
                _contract_edges, "node BIGINT, root BIGINT"
            )
        )
        if _is_star_forest(contracted_df):
            return materializer(contracted_df.distinct())
        parents_df = broadcast_if_small(
            materializer(
                contracted_df.groupBy("node").agg(F.min("root").alias("parent"))
            )
        )
        edges_df = (
            contracted_df.join(parents_df, "node")
            .join(parents_df.toDF("root", "above"), "root", "left")
            .selectExpr(
                "if(root = parent, node, parent) AS a", "coalesce(above, root) AS b"
            )
            .distinct()
        )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has exactly one root, counting each root as its own root."""
    endpoints_df = edges_df.select(
        F.explode(F.array("node", "root")).alias("end"), "root"
    )
    return (
        endpoints_df.groupBy("end")
        .agg((F.min("root") < F.max("root")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with star graphs that preserve connectivity."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= EDGES_PER_BATCH:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
    non_root_mask = nodes != nodes[roots]
    return pa.record_batch(
        [nodes[non_root_mask], nodes[roots[non_root_mask]]], ["node", "root"]
    )
