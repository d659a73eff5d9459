"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and long paths shrink geometrically. Each node's minimum neighbour is found by aggregation and
joined back, so the edges of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import IterationState


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each `node` with its `root`, the minimum node in its component.

    Roots, and therefore isolated nodes, are omitted from the result.
    """
    pairs = edge_list.toDF("one", "other").filter("one <> other")
    state = IterationState()
    edges = state.write(
        pairs.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = state.write(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup(edges, _find_min_neighbours(edges).toDF("low", "lowest"), "low")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _find_min_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    violation_flags = endpoints.groupBy("node").agg(
        expr("bool_or(has_lower) AND count(*) > 1 AS tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
