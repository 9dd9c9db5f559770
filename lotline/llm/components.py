"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotline.llm.batches import Columns, map_batches
from lotline.llm.grouping import with_group_aggregates
from lotline.sources.storage import stage

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the graph is a star
    forest. This never increases the edge count, takes polylogarithmically many steps and spreads
    high-degree nodes across tasks. Once at most ``edges_per_task`` edges remain, a single task finishes.
    """
    edges = stage(
        edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").filter(
            "node > root"
        ),
        "links",
    )
    while edges.count() > edges_per_task:
        if _is_star_forest(edges):
            return edges
        edges = stage(_small_star(stage(_large_star(edges), "links")), "links")
    return stage(
        map_batches(
            edges.coalesce(1), _resolve_components_locally, "node long, root long"
        ),
        "components",
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst, parent = (
        endpoints[: len(src)],
        endpoints[len(src) :],
        np.arange(len(nodes)),
    )
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return nodes, nodes[parent]


def _resolve_components_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edge_batches := list(batches):
        nodes, roots = local_connected_components(
            *(column.to_numpy() for column in pa.concat_batches(edge_batches).columns)
        )
        yield nodes[nodes != roots], roots[nodes != roots]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, other)"
    )
    neighbours_df = with_group_aggregates(
        bidirectional_edges, ["centre"], ["other"], smallest="min(other)"
    )
    return neighbours_df.filter("other > centre").selectExpr(
        "other AS node", "least(smallest, centre) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_aggregates(
        edges, ["node"], ["root"], smallest="min(root)"
    )
    return neighbours_df.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, 1, root, 0) AS (end, upward)", "1 AS links"
    )
    degrees_df = (
        endpoints_df.groupBy("end")
        .sum("upward", "links")
        .toDF("end", "upward", "links")
    )
    return degrees_df.filter("upward > 0 AND links > 1").isEmpty()
