"""Distributed connected components, computed without collecting the edges to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull

from riskframe.llm.tasks import map_partitions
from riskframe.operators.joins import lookup_join
from riskframe.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component.

    Root nodes get no row of their own. Each iteration reduces the edges in every partition to star graphs, then
    points each node at its root's root (pointer jumping). A high-degree node costs one row per partition, and
    long paths halve in length with each iteration.
    """
    while True:
        star_edges = materialize(
            map_partitions(edges, _find_local_components, "node long, root long")
        )
        node_roots = star_edges.union(star_edges.selectExpr("root", "BIGINT(NULL)"))
        is_unresolved = count("root") + F.max(isnull("root").cast("int")) > 1
        unresolved = materialize(
            node_roots.groupBy("node")
            .agg(F.min("root").alias("higher"), is_unresolved.alias("is_unsettled"))
            .filter("is_unsettled")
            .selectExpr("node AS root", "higher")
        )
        if unresolved.isEmpty():
            return star_edges
        edges = (
            lookup_join(star_edges, unresolved, "root")
            .select("node", coalesce("higher", "root"))
            .repartition("node")
        )


def _find_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edges = np.unique(np.concatenate(edge_arrays, axis=1), return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
    is_non_root = nodes != nodes[parent]
    yield nodes[is_non_root], nodes[parent[is_non_root]]
