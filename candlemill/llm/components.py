"""Distributed connected components for graphs too large for a single machine.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
turn every component into a star rooted at its smallest node. Between iterations, each task contracts its local edges,
which greatly reduces the number of iterations.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.corpus import checkpoint
from candlemill.operators.skew import salted_join

EDGE_SCHEMA = "node long, root long"

_MAX_EDGES_IN_MEMORY = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Each input row is an undirected edge between ``node`` and ``root``. Component roots get no output row of their own.
    """
    edges = _contract_local_edges(
        edges.select(
            F.greatest("node", "root").alias("node"),
            F.least("node", "root").alias("root"),
        )
    )
    while not _is_star_forest(edges):
        edges = _contract_local_edges(_small_star(checkpoint(_large_star(edges))))
    return edges


def build_spanning_forest(
    edge_batches: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield a reduced edge set with the same connectivity, in bounded memory. Input arrays have shape (2, n_edges)."""
    buffer, n_edges = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        n_edges += edges.shape[1]
        if n_edges >= _MAX_EDGES_IN_MEMORY:
            yield _to_star_edges(np.hstack(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        edges = roots[edges]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return build_spanning_forest(
            np.stack([batch["node"], batch["root"]]) for batch in batches
        )

    return checkpoint(edges.distinct().mapInArrow(contract_partition, EDGE_SCHEMA))


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = salted_join(
        edges, _min_neighbours(edges, "root"), ["root"], ["node"], "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _min_neighbours(edges, "node"), ["node"], ["root"])
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (member, is_leaf)")
    return (
        nodes.groupBy("member")
        .agg(F.expr("any(is_leaf) AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
