"""Exact association rules for product pairs, avoiding full pair generation for large baskets.

Each product's rules require a known minimum number of shared baskets. If fewer than that many of its baskets are
excluded, every qualifying consequent must still appear in a remaining basket. A product's largest baskets can
therefore skip pair generation and are only probed for candidates generated from its smaller baskets. This is the
prefix filter of Bayardo et al., "Scaling Up All Pairs Similarity Search" (2007).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, expr

from tallyhouse.operators.joins import lookup, salted_join
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.source import SourceFolder

# Baskets of up to SMALL_BASKET items have rank 0 and always generate pairs. Larger ones are ranked by size, then by
# TIE_BITS bits of their hashed id. This makes ranks nearly unique while bounding the window size for hot products.
SMALL_BASKET = 16
TIE_BITS = 12

# Maximum fraction of a rule's minimum support that is excluded from pair generation. Closer to 1, every random
# co-occurrence would become a candidate, and probing a hot product's baskets would cost more than it saves.
PROBED_SHARE = 0.8

PAIR_COLUMNS = ("product_id", "other_product_id")


def association_rules(
    items: DataFrame, *, least_orders: int = 5, least_percent: int = 10
) -> DataFrame:
    """Mine pairwise association rules from distinct (`order_id`, `product_id`) rows.

    A pair must occur in at least `least_orders` baskets and `least_percent` percent of the antecedent's baskets.
    """
    frequent_items = materialize(_frequent_items(items, least_orders))
    probe_plan = materialize(
        _build_probe_plan(frequent_items, least_orders, least_percent)
    )
    large_basket_items = lookup(
        frequent_items.filter("rank > 0"), probe_plan, "product_id"
    )
    consequents = large_basket_items.selectExpr(
        "order_id", "product_id AS other_product_id", "baskets AS other_baskets"
    )
    probe_items = large_basket_items.filter("rank >= first_probed_rank").select(
        "order_id", "product_id"
    )
    prefix_items = large_basket_items.filter("rank < first_probed_rank").select(
        "order_id", "product_id", "needed"
    )

    large_basket_pairs = salted_join(
        consequents, prefix_items, ["order_id"], salt="other_product_id"
    ).filter("other_baskets >= needed")
    pairs = union_by_name(
        [_small_basket_pairs(frequent_items), large_basket_pairs.select(*PAIR_COLUMNS)]
    ).filter("product_id <> other_product_id")
    candidates = lookup(
        pairs.groupBy(*PAIR_COLUMNS).agg(count("*").alias("seen")),
        probe_plan,
        "product_id",
    )
    candidates = materialize(candidates.filter("seen + probed_baskets >= needed"))

    probes = salted_join(
        probe_items,
        candidates.filter("probed_baskets > 0").select(*PAIR_COLUMNS),
        ["product_id"],
        salt="order_id",
    )
    match_counts = (
        probes.join(consequents, ["order_id", "other_product_id"], "semi")
        .groupBy(*PAIR_COLUMNS)
        .count()
    )
    pair_counts = candidates.join(match_counts, list(PAIR_COLUMNS), "left").selectExpr(
        "*", "seen + coalesce(count, 0) AS pair_orders"
    )
    consequent_counts = probe_plan.selectExpr(
        "product_id AS other_product_id", "baskets AS other_baskets"
    )
    confidence = col("pair_orders") / col("baskets")
    consequent_support = (
        col("other_baskets") / items.selectExpr("count(DISTINCT order_id)").scalar()
    )
    return lookup(
        pair_counts.filter("pair_orders >= needed"),
        consequent_counts,
        "other_product_id",
    ).select(
        *PAIR_COLUMNS,
        "pair_orders",
        confidence.alias("confidence"),
        (confidence / consequent_support).alias("lift"),
    )


def _frequent_items(items: DataFrame, least_orders: int) -> DataFrame:
    """Return the items whose product meets the minimum support, with their basket's `rank`."""
    frequent_products = (
        items.groupBy("product_id")
        .agg(count("*").alias("baskets"))
        .filter(f"baskets >= {least_orders}")
    )
    large_baskets = (
        items.groupBy("order_id")
        .agg(count("*").alias("size"))
        .filter(f"size > {SMALL_BASKET}")
    )
    return lookup(
        lookup(items, frequent_products, "product_id").filter("baskets IS NOT NULL"),
        large_baskets,
        "order_id",
    ).selectExpr(
        "order_id",
        "product_id",
        f"coalesce((size << {TIE_BITS}) + pmod(xxhash64(order_id), 1 << {TIE_BITS}), 0) AS rank",
    )


def _build_probe_plan(
    frequent_items: DataFrame, least_orders: int, least_percent: int
) -> DataFrame:
    """Compute each product's basket count, minimum support and probe-only ranks, chosen from the highest down."""
    rank_counts = (
        frequent_items.groupBy("product_id", "rank")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY product_id) AS baskets",
            "sum(count) OVER (PARTITION BY product_id ORDER BY rank DESC) AS this_large",
        )
    )
    rank_counts = rank_counts.selectExpr(
        "*",
        f"greatest({least_orders}, (baskets * {least_percent} + 99) div 100) AS needed",
    )
    probe_condition = f"rank > 0 AND this_large <= {PROBED_SHARE} * needed"
    return rank_counts.groupBy("product_id", "baskets", "needed").agg(
        expr(f"sum(if({probe_condition}, count, 0)) AS probed_baskets"),
        expr(f"1 + max(if({probe_condition}, 0, rank)) AS first_probed_rank"),
    )


def _small_basket_pairs(frequent_items: DataFrame) -> DataFrame:
    """Generate all product pairs in small baskets. Each item pairs with fewer than `SMALL_BASKET` others."""
    baskets = (
        frequent_items.filter("rank = 0")
        .groupBy("order_id")
        .agg(collect_list("product_id").alias("products"))
    )
    return baskets.selectExpr("products", "explode(products) AS product_id").selectExpr(
        "product_id", "explode(products) AS other_product_id"
    )


def product_basket_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product association rules with at least five shared orders and at least 10% confidence."""
    lines = SourceFolder(spark, source_dir).table("order_details")
    return association_rules(
        lines.filter("quantity > 0").select("order_id", "product_id")
    )
