"""Product recommendations for a customer's next orders.

Wholesale customers mostly make repeat purchases. A product's score is the customer's purchase count plus a
pseudo-count proportional to its overall popularity, which gives an unnormalized Bayesian estimate of their
preference. A product the customer has never bought can reach the top N only if it is an overall best-seller,
so adding those as candidates gives the exact top N over the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from tallyhouse.functions.dates import timestamp
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.sales import line_sales
from tallyhouse.sources.scratch import materialize_with_metrics, scratch_scope
from tallyhouse.sources.source import SourceFolder
from tallyhouse.sources.store import Store

MAX_RECOMMENDATIONS = 10
PRIOR_PURCHASE_COUNT = 50


def compute_recommendations(purchases: DataFrame) -> DataFrame:
    """Return the top products for each customer, given one row per purchase with `customer_id` and `product_id`."""
    purchase_counts, metrics = materialize_with_metrics(
        purchases.groupBy("customer_id", "product_id").count(), purchases="sum(count)"
    )
    popularity_prior = (
        F.sum("count") * PRIOR_PURCHASE_COUNT / lit(metrics["purchases"])
    ).alias("appeal")
    products = purchase_counts.groupBy("product_id").agg(popularity_prior)

    best_sellers = products.orderBy(desc("appeal"), "product_id").limit(
        MAX_RECOMMENDATIONS
    )
    best_sellers_array = best_sellers.selectExpr(
        "collect_list(struct(product_id, appeal AS score))"
    ).scalar()
    default_candidates = (
        purchase_counts.select("customer_id")
        .distinct()
        .withColumn("best_sellers", best_sellers_array)
    )
    candidates = union_by_name(
        [
            lookup(purchase_counts, products, "product_id").selectExpr(
                "customer_id", "product_id", "count + appeal AS score"
            ),
            default_candidates.selectExpr("customer_id", "inline(best_sellers)"),
        ]
    )
    scored = candidates.groupBy("customer_id", "product_id").agg(
        F.max("score").alias("score")
    )
    # Spark applies the rank limit in each task before the shuffle, so customers with many candidates stay cheap.
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    )
    ranked = scored.select(
        "customer_id", rank.alias("suggestion_rank"), "product_id", "score"
    )
    return ranked.filter(col("suggestion_rank") <= MAX_RECOMMENDATIONS)


@scratch_scope()
def product_recommendations(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    train_before: str = "2025-07-01",
) -> DataFrame:
    """Write the top ten recommendations, including reorders, for each customer with purchases before `train_before`."""
    lines = line_sales(SourceFolder(spark, source_dir)).filter(
        "quantity > 0 AND customer_id IS NOT NULL"
    )
    purchases = lines.filter(col("order_date") < timestamp(train_before))
    return (
        Store.at(spark, target_dir)
        .report("product_recommendations")
        .replace(compute_recommendations(purchases))
    )
