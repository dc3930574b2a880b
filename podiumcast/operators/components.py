"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is one
aggregation and one join, no task has to hold an entire component, and the number of steps is
logarithmic in the length of a chain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from podiumcast.execution import materialize
from podiumcast.operators.relational import skew_aware_join, aggregate_by


def connected_components(edges_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has columns ``a`` and ``b``, plus the ``scope`` columns that partition it into
    independent graphs. Root nodes have no output row of their own.
    """
    directed_df = edges_df.filter("a != b").selectExpr(
        *scope, "greatest(a, b) AS node", "least(a, b) AS root"
    )
    graph_df = materialize(directed_df.distinct())
    while not _is_star_forest(graph_df, scope):
        graph_df = materialize(
            _small_star(materialize(_large_star(graph_df, scope)), scope)
        )
    return graph_df


def _symmetrize_edges(edges_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    both_directions_sql = "array(struct(node, root AS neighbour), struct(root AS node, node AS neighbour))"
    return edges_df.selectExpr(*scope, f"inline({both_directions_sql})")


def _is_star_forest(edges_df: DataFrame, scope: Sequence[str]) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees_df = aggregate_by(
        _symmetrize_edges(edges_df, scope),
        [*scope, "node"],
        degree="count(*)",
        below="count_if(neighbour < node)",
    )
    return degrees_df.filter("below > 0 AND degree > 1").isEmpty()


def _large_star(edges_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    node_keys = [*scope, "node"]
    neighbours_df = _symmetrize_edges(edges_df, scope)
    min_node_df = aggregate_by(
        neighbours_df, node_keys, smallest="least(node, min(neighbour))"
    )
    larger_neighbours_df = skew_aware_join(
        neighbours_df.filter("neighbour > node"), min_node_df, node_keys, "inner"
    )
    return larger_neighbours_df.selectExpr(
        *scope, "neighbour AS node", "smallest AS root"
    )


def _small_star(edges_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node_keys = [*scope, "node"]
    smaller_neighbours_df = skew_aware_join(
        edges_df,
        aggregate_by(edges_df, node_keys, smallest="min(root)"),
        node_keys,
        "inner",
    )
    return smaller_neighbours_df.selectExpr(
        *scope, "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
