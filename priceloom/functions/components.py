"""Connected components of a graph represented as an edge list."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from priceloom.functions.frames import derive_columns, union_by_name, aggregate_by
from priceloom.functions.joins import lookup_join


def find_component_roots(
    edges: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Rewrite ``node`` -> ``lesser`` edges until each points to its component's root, the smallest node.

    Roots have no row of their own. Components are computed separately for each value of ``partition_cols``,
    and ``materialize`` persists each iteration. Uses the alternating large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which shorten paths geometrically
    and never increase the edge count.
    """
    edges = materialize(edges.select(*partition_cols, "node", "lesser").distinct())
    while not _has_converged(edges, partition_cols):
        edges = materialize(
            _small_star(_large_star(edges, partition_cols), partition_cols).distinct()
        )
    return edges


def _large_star(edges: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    min_neighbours = aggregate_by(
        edges, (*partition_cols, "node"), least="min(lesser)"
    ).withColumnRenamed("node", "lesser")
    joined = lookup_join(edges, min_neighbours, (*partition_cols, "lesser"), "left")
    return joined.selectExpr(
        *partition_cols, "node", "coalesce(least, lesser) AS lesser"
    )


def _small_star(edges: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = aggregate_by(edges, (*partition_cols, "node"), least="min(lesser)")
    joined = lookup_join(edges, min_neighbours, (*partition_cols, "node"))
    return joined.selectExpr(
        *partition_cols, "if(lesser = least, node, lesser) AS node", "least AS lesser"
    )


def _has_converged(edges: DataFrame, partition_cols: Sequence[str]) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = union_by_name(
        [
            derive_columns(edges, outgoing="true"),
            derive_columns(edges, node="lesser", outgoing="false"),
        ]
    )
    degrees = aggregate_by(
        endpoints,
        (*partition_cols, "node"),
        tangled="bool_or(outgoing) AND count(*) > 1",
    )
    return degrees.where("tangled").isEmpty()
