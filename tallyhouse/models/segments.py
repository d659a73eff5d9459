"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, datediff, expr, lit, stddev_pop

from tallyhouse.functions.money import total
from tallyhouse.session import run_concurrently
from tallyhouse.sources.sales import order_sales
from tallyhouse.sources.scratch import materialize_with_metrics
from tallyhouse.sources.source import SourceFolder

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "order_count", "net_sales")

# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute each customer's recency (days before the latest order in the dataset), order count and net sales."""
    customers = orders.groupBy("customer_id").agg(
        F.max("full_date").alias("last_day"),
        count("*").alias("order_count"),
        total("net_sales"),
    )
    customers, metrics = materialize_with_metrics(customers, today="max(last_day)")
    recency = datediff(lit(metrics["today"]), "last_day")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *RFM_COLUMNS
    )


def with_segment(customers: DataFrame) -> DataFrame:
    """Add a k-means `segment`. Features are log-scaled and standardized so no single metric or outlier dominates."""
    log_cols = [expr(f"log1p(greatest(double({name}), 0))") for name in RFM_COLUMNS]
    stats = customers.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", lit(0))
    features = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
    features_df = customers.withColumn("features", array_to_vector(array(features)))
    estimators = [
        KMeans(k=NUM_SEGMENTS, seed=seed, maxIter=50, tol=5e-3, predictionCol="segment")
        for seed in SEEDS
    ]
    models = run_concurrently(
        customers.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each customer with orders to one of five segments based on purchasing behaviour."""
    orders = order_sales(SourceFolder(spark, source_dir)).filter(
        "customer_id IS NOT NULL AND full_date IS NOT NULL"
    )
    return with_segment(compute_rfm_metrics(orders))
