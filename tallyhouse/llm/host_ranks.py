"""Compute host trust and distrust scores using personalized PageRank over the host link graph.

TrustRank propagates trust from trusted seeds along links, since good sites rarely link to bad ones (Gyöngyi,
Garcia-Molina and Pedersen, 2004). For the same reason, Anti-TrustRank propagates distrust from blocked seeds
along reversed links (Krishnan and Raj, 2006).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import (
    IterationState,
    materialize,
    materialize_and_cleanup,
)


def compute_host_ranks(
    edges: DataFrame, seeds: DataFrame, *, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return `host`, `trust` and `distrust` for hosts reachable from a seed. Each score sums to 1 if it has seeds.

    `edges` contains distinct links from `host` to `target`. `seeds` contains `trust` and `distrust` weights per
    `host`. Rank from dangling nodes is redistributed to the seeds. Each iteration updates both random walks and
    pre-aggregates contributions before the shuffle, so high-degree hosts do not become a bottleneck.
    """

    def propagate() -> DataFrame:
        walk_edges = edges.selectExpr(
            "stack(2, 'trust', host, target, 'distrust', target, host) AS (walk, host, next)"
        )
        edge_weights = walk_edges.groupBy("walk", "host").agg(
            (damping / count("*")).alias("share")
        )
        transitions = materialize(lookup(walk_edges, edge_weights, "walk", "host"))
        seed_weights_sql = "stack(2, 'trust', double(trust), 'distrust', double(distrust)) AS (walk, rank)"
        ranks = seed_ranks = materialize(
            seeds.selectExpr(seed_weights_sql, "host").filter("rank > 0")
        )

        # Redistributing dangling rank to the seeds only rescales the result, so normalizing at the end is enough.
        state = IterationState()
        for _ in range(iterations):
            ranked_edges = lookup(transitions, ranks, "walk", "host").filter(
                "rank IS NOT NULL"
            )
            contribs = ranked_edges.selectExpr(
                "walk", "next AS host", "rank * share AS rank"
            ).unionByName(seed_ranks)
            ranks = state.write(
                contribs.groupBy("walk", "host").agg(F.sum("rank").alias("rank"))
            )
        totals = dict(ranks.groupBy("walk").sum("rank").collect())
        return ranks.groupBy("host").agg(
            *(
                (
                    F.sum(when(col("walk") == walk, col("rank")).otherwise(0))
                    / totals.get(walk, 1)
                ).alias(walk)
                for walk in ("trust", "distrust")
            )
        )

    return materialize_and_cleanup(propagate)
