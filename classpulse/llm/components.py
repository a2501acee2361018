"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.frames import skew_safe_left_join
from classpulse.session import Workspace

_EDGE_BUFFER_SIZE = 1_000_000


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _to_star_edges(edges: list[np.ndarray]) -> pa.RecordBatch:
    nodes, endpoint_idx = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    parents = nodes[_find_component_roots(len(nodes), *endpoint_idx.reshape(2, -1))]
    is_child = nodes != parents
    return pa.record_batch({"node": nodes[is_child], "parent": parents[is_child]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges, linking each node to the minimum id in its local component."""
    edges, n_buffered = [], 0
    for batch in batches:
        if n_buffered >= _EDGE_BUFFER_SIZE:
            yield _to_star_edges(edges)
            edges, n_buffered = [], 0
        edges.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_buffered += batch.num_rows
    if edges:
        yield _to_star_edges(edges)


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to `root`, its component's minimum id.

    Each iteration contracts every partition's edges to stars, then applies pointer jumping to
    shorten all paths at once. The first iteration uses the input partitioning. Later ones
    repartition by the larger endpoint, so a large component's root doesn't become a hot key.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    stale_tables: list[DataFrame] = []
    while True:
        stars = workspace.write(
            edges.mapInArrow(_contract_partition, "node long, parent long")
        )
        workspace.drop(*stale_tables)
        centres = stars.select(F.col("parent").alias("node"))
        is_centre = F.max(F.col("parent").isNull().cast("int"))
        unconverged = workspace.write(
            stars.unionByName(centres, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.min("parent").alias("above"),
                (F.count("parent") + is_centre).alias("roles"),
            )
            .filter("roles > 1")
            .select(F.col("node").alias("parent"), "above")
        )
        if not unconverged.count():
            return stars.withColumnRenamed("parent", "root")
        edges = (
            skew_safe_left_join(stars, unconverged, ["parent"], "node")
            .select("node", F.coalesce("above", "parent").alias("parent"))
            .repartition("node")
            .sortWithinPartitions("node", "parent")
        )
        stale_tables = [stars, unconverged]
