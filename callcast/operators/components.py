"""Connected components of a graph of any size and diameter."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from callcast.runtime import materialize, materialize_with_metrics

EDGES_PER_TASK = 250_000
_COMPONENTS_SCHEMA = "node bigint, component bigint"


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each linked ``node`` with its ``component``'s minimum node id, given bigint edges ``a`` and ``b``.

    Each task takes a bounded range of the edges and resolves its nodes to local roots. A node with different
    roots in different tasks links those roots, which yields a much smaller graph. That graph is solved
    recursively and its labels are propagated back to the original nodes.
    """
    edges_df, (edge_count,) = materialize_with_metrics(
        edges_df.filter("a != b").select("a", "b").distinct(), "count(*)"
    )
    num_partitions = max(math.ceil(edge_count / edges_per_task), 1)
    if num_partitions == 1:
        return materialize(
            edges_df.coalesce(1).mapInArrow(_find_local_components, _COMPONENTS_SCHEMA)
        )

    # Range partitioning colocates a node's neighbours but can still split a high-degree node across partitions.
    symmetric_df = edges_df.selectExpr(
        "stack(2, a, b, b, a) AS (a, b)"
    ).repartitionByRange(num_partitions, "a", "b")
    local_components_df = symmetric_df.mapInArrow(
        _find_local_components, _COMPONENTS_SCHEMA
    )
    # A node has at most one root per task.
    roots_df = materialize(
        local_components_df.groupBy("node").agg(expr("collect_set(component) AS roots"))
    )
    merged_df = connected_components(
        roots_df.selectExpr("array_min(roots) AS a", "explode(roots) AS b"),
        edges_per_task,
    )
    labels_df = roots_df.selectExpr("node", "array_min(roots) AS root").join(
        merged_df.toDF("root", "top"), "root", "left"
    )
    return materialize(labels_df.selectExpr("node", "coalesce(top, root) AS component"))


def reduce_to_spanning_edges(
    edges_df: DataFrame, chunk_size: int = EDGES_PER_TASK
) -> DataFrame:
    """Replace each chunk of edges (``a``, ``b``) with a forest that has the same components, without a shuffle."""

    def sparsify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield from _find_local_components(chunk)
                chunk = []
        yield from _find_local_components(chunk)

    return (
        edges_df.select("a", "b")
        .mapInArrow(sparsify, _COMPONENTS_SCHEMA)
        .toDF("b", "a")
        .filter("a != b")
        .select("a", "b")
    )


def find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the minimum connected node for each node from 0 to ``num_nodes - 1``. Runs within a single task."""
    roots = np.arange(num_nodes)
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return roots


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edge_arrays:
        nodes, indices = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[
                    find_component_roots(len(nodes), indices.reshape(-1, 2))
                ],
            }
        )
