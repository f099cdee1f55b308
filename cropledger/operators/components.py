"""Connected components of many independent graphs, any of which may be very large.

Each graph's edges are hashed into partitions of bounded size, and each partition is solved with
union-find in a single task. That is enough for a typical small graph. Graphs that span several
partitions continue with the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), which never collect a component and converge quickly even on long chains.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cropledger.operators.joins import join_aggregate
from cropledger.session import materialize

EDGES_PER_PARTITION = 250_000


def connected_components(
    edges: DataFrame, graph_col: str, edges_per_partition: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Label each ``node`` of each graph with the minimum node of its component, as ``least``.

    ``edges`` must have the ``graph_col`` column and two distinct endpoints, ``node`` and ``other``.
    """
    partition_counts = edges.groupBy(graph_col).agg(
        expr(f"ceil(count(*) / {edges_per_partition}) AS parts")
    )
    partitioned = join_aggregate(edges, partition_counts, [graph_col]).selectExpr(
        graph_col,
        "parts",
        "pmod(xxhash64(node, other), parts) AS part",
        "node",
        "other",
    )
    stars = materialize(
        partitioned.groupBy(graph_col, "part").applyInArrow(
            _compute_local_components, partitioned.schema
        )
    )
    resolved = stars.filter("parts = 1").select(graph_col, "node", "other")
    unresolved = stars.filter("parts > 1 AND node <> other").select(
        graph_col, "node", "other"
    )
    if not unresolved.isEmpty():
        resolved = resolved.unionByName(contract_to_stars(unresolved, graph_col))
    return resolved.withColumnRenamed("other", "least")


def _compute_local_components(part: pa.Table) -> pa.Table:
    """Run union-find on a partition and return an edge from each node to its local component's minimum node."""
    parents: dict = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edge in zip(part["node"].to_pylist(), part["other"].to_pylist(), strict=True):
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    edge_columns = {
        "node": list(parents),
        "other": [find_root(node) for node in parents],
    }
    constant_columns = {
        name: pa.repeat(part[name][0], len(parents))
        for name in part.column_names
        if name not in edge_columns
    }
    return pa.table(constant_columns | edge_columns, schema=part.schema)


def contract_to_stars(edges: DataFrame, *graph_cols: str) -> DataFrame:
    """Rewire edges, directed from a larger ``node`` to a smaller ``other``, until each component is a star.

    Returns one row per node, with its component's minimum node as ``other``. No task ever holds a whole
    component. ``graph_cols`` optionally names the columns that identify separate graphs.
    """
    while True:
        edges = materialize(_small_star(_large_star(edges, graph_cols), graph_cols))
        edges_by_node = _symmetrize_edges(edges, graph_cols).groupBy(
            *graph_cols, "node"
        )
        if (
            edges_by_node.agg(expr("count(*) > 1 AND min(other) < node AS is_inner"))
            .filter("is_inner")
            .isEmpty()
        ):
            return edges.unionByName(
                edges.selectExpr(*graph_cols, "other AS node", "other").distinct()
            )


def _large_star(edges: DataFrame, graph_cols: Sequence[str]) -> DataFrame:
    neighbours = _with_min_neighbour(_symmetrize_edges(edges, graph_cols), graph_cols)
    return (
        neighbours.filter("other > node")
        .selectExpr(*graph_cols, "other AS node", "least AS other")
        .distinct()
    )


def _small_star(edges: DataFrame, graph_cols: Sequence[str]) -> DataFrame:
    neighbours = _with_min_neighbour(edges, graph_cols)
    return neighbours.selectExpr(
        *graph_cols, "IF(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _symmetrize_edges(edges: DataFrame, graph_cols: Sequence[str]) -> DataFrame:
    return edges.selectExpr(
        *graph_cols, "stack(2, node, other, other, node) AS (node, other)"
    )


def _with_min_neighbour(edges: DataFrame, graph_cols: Sequence[str]) -> DataFrame:
    min_neighbours = edges.groupBy(*graph_cols, "node").agg(
        expr("least(node, min(other)) AS least")
    )
    return join_aggregate(edges, min_neighbours, [*graph_cols, "node"])
