"""Traverse parent-child hierarchies of any depth. The input has one row per `node`, with a nullable `parent`.

Both traversals use pointer jumping, doubling the distance covered in each iteration, so a million levels take
twenty iterations. Missing parents and cycles are supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.scratch import IterationState, materialize


def build_ancestor_paths(nodes: DataFrame) -> DataFrame:
    """Return each node with its `chain`, the path from its topmost ancestor to itself, and a `status`.

    The status is 'rooted' if the topmost ancestor has a null parent and 'orphaned' if its parent is not in the
    input. Nodes in a cycle and their descendants are 'cyclic' and have a null chain.
    """
    paths = _with_parent_known(nodes).selectExpr(
        "node",
        "array(node) AS chain",
        "if(parent_known, parent, NULL) AS ahead",
        "CASE WHEN parent IS NULL THEN 'rooted' WHEN parent_known IS NULL THEN 'orphaned' END AS status",
    )
    state, prev_unfinished = IterationState(), None
    while True:
        paths, metrics = state.write_with(paths, unfinished="count(ahead)")
        # Depths are contiguous, so if an iteration resolves no nodes, the remaining ones can never be resolved.
        if metrics["unfinished"] in (0, prev_unfinished):
            return paths.selectExpr(
                "node",
                "coalesce(status, 'cyclic') AS status",
                "if(ahead IS NULL, chain, NULL) AS chain",
            )
        prev_unfinished = metrics["unfinished"]
        ancestors = paths.selectExpr(
            "node AS ahead", "struct(chain, ahead, status) AS above"
        )
        extended = lookup(
            paths.filter("ahead IS NOT NULL"), ancestors, "ahead"
        ).selectExpr(
            "node", "concat(above.chain, chain) AS chain", "above.ahead", "above.status"
        )
        paths = paths.filter("ahead IS NULL").unionByName(extended)


def compute_subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures over each node and its descendants, counting each once.

    Totals propagate upward by pointer jumping, which avoids building the transitive closure. This would
    double-count within a cycle, so nodes in a cycle instead get the totals of that cycle and all its descendants.
    """
    initial = materialize(
        _with_parent_known(nodes).selectExpr(
            "node",
            "if(parent_known, parent, NULL) AS ahead",
            "node AS lowest",
            *measures,
        )
    )
    state, totals, prev_reached = IterationState(), initial, None
    while True:
        totals, metrics = state.write_with(
            _pointer_jump(totals.select(*initial.columns), measures),
            moving="count(ahead)",
            reached="count(reached)",
            falling="count_if(fell AND ahead IS NOT NULL)",
        )
        # Once the set of reached nodes stops shrinking, it contains exactly the nodes in cycles. Once `lowest`
        # stops decreasing, it is the same for every node in a cycle.
        if metrics["moving"] == 0 or (
            metrics["reached"] == prev_reached and metrics["falling"] == 0
        ):
            break
        prev_reached = metrics["reached"]

    in_cycle = expr("reached IS NOT NULL AND ahead IS NOT NULL")
    cycles = totals.filter(in_cycle).selectExpr("node", "lowest AS loop")
    node_to_cycle = lookup(
        totals.filter("ahead IS NOT NULL").select("node", "ahead"),
        cycles.toDF("ahead", "loop"),
        "ahead",
    )
    cycle_totals = (
        node_to_cycle.join(initial, "node").groupBy("loop").agg(*_sum_columns(measures))
    )
    return union_by_name(
        df.select("node", *measures)
        for df in (totals.filter(~in_cycle), lookup(cycles, cycle_totals, "loop"))
    )


def _pointer_jump(totals: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the jump distance from k to 2k.

    Each row holds the totals of the node and its descendants fewer than k levels below, its k-th ancestor in `ahead`
    (null past the root), and the minimum node on that path in `lowest`. The result adds two flags: `reached` if the
    node was the target of a jump, and `fell` if its `lowest` decreased.
    """
    active = totals.filter("ahead IS NOT NULL")
    ancestors = totals.selectExpr("node AS ahead", "struct(ahead, lowest) AS above")
    advanced = lookup(active, ancestors, "ahead").selectExpr(
        "node",
        "above.ahead",
        "least(lowest, above.lowest) AS lowest",
        "above.lowest < lowest AS fell",
        *measures,
    )
    contributions = active.selectExpr("ahead AS node", "true AS reached", *measures)
    pointer_aggs = [
        F.max(name).alias(name) for name in ("ahead", "lowest", "fell", "reached")
    ]
    return (
        union_by_name([totals.filter("ahead IS NULL"), advanced, contributions])
        .groupBy("node")
        .agg(*pointer_aggs, *_sum_columns(measures))
    )


def _sum_columns(measures: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in measures]


def _with_parent_known(nodes: DataFrame) -> DataFrame:
    return lookup(
        nodes, nodes.selectExpr("node AS parent", "true AS parent_known"), "parent"
    )
