"""Approximate profiling with fixed-size, mergeable sketches, for when exact results would need a large shuffle."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from tallyhouse.functions.dates import month_label
from tallyhouse.operators.rows import union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.sales import line_sales, order_sales
from tallyhouse.sources.source import SourceFolder
from tallyhouse.sources.store import Store

# 2^14 registers give a standard error of 0.8% at about 8 KB per sketch.
SKETCH_BITS = 14
SKETCHED_ENTITIES = ("order", "product", "customer")

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

HOT_KEY_THRESHOLD = 0.01
HOT_KEY_COLUMNS = {
    "order_details": "product_id",
    "cdc_order_details": "product_id",
    "order_headers": "customer_id",
    "cdc_orders": "customer_id",
}


def monthly_sketches(lines: DataFrame) -> DataFrame:
    """Compute the line count and HyperLogLog sketches of orders, products and customers per month (or 'undated')."""
    sketches = lines.groupBy(
        expr("trunc(CAST(order_date AS date), 'month') AS month")
    ).agg(
        count("*").alias("line_count"),
        *(
            hll_sketch_agg(f"{entity}_id", SKETCH_BITS).alias(f"{entity}_sketch")
            for entity in SKETCHED_ENTITIES
        ),
    )
    return sketches.select(
        coalesce(month_label("month"), lit("undated")).alias("period"),
        *sketches.columns[1:],
    )


def _build_estimate_exprs() -> list[Column]:
    return [
        F.sum("line_count").alias("line_count"),
        *(
            hll_sketch_estimate(hll_union_agg(f"{entity}_sketch")).alias(
                f"{entity}_estimate"
            )
            for entity in SKETCHED_ENTITIES
        ),
    ]


def estimate_months(
    sketches: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Profile an inclusive month range, such as '2024-03' to '2024-08', using only stored sketches."""
    return sketches.filter(col("period").between(first_month, last_month)).agg(
        *_build_estimate_exprs()
    )


def approx_fact_profile(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches, and estimate distinct orders, products and customers per month and overall."""
    table = Store.at(spark, target_dir).report("monthly_sketches")
    sketches = table.replace(
        monthly_sketches(line_sales(SourceFolder(spark, source_dir)))
    )
    return (
        sketches.withColumn("period", expr("explode(array(period, 'all'))"))
        .groupBy("period")
        .agg(*_build_estimate_exprs())
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate order value quartiles and upper percentiles per country to show the spread that an average hides."""
    orders_by_country = order_sales(SourceFolder(spark, source_dir)).groupBy("country")
    quantiles = percentile_approx(
        "net_sales", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    country_stats = orders_by_country.agg(
        count("*").alias("order_count"), quantiles.alias("order_value")
    )
    exploded_stats = country_stats.withColumn(
        "percentile", lit(list(PERCENTILES))
    ).selectExpr(
        "country", "order_count", "inline(arrays_zip(percentile, order_value))"
    )
    return exploded_stats.select("country", "percentile", "order_count", "order_value")


def find_hot_keys(
    df: DataFrame, column: str, min_fraction: float = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return the non-null values of `column` that occur in at least `min_fraction` of the rows.

    A frequent-items pass, which allows false positives but no false negatives, yields at most `2 / min_fraction`
    candidates. A second pass counts only those, so the many rare values are never shuffled.
    """
    candidates = (
        df.filter(col(column).isNotNull())
        .freqItems([column], min_fraction / 2)
        .first()[0]
    )
    counts = df.groupBy(
        when(col(column).isin(candidates), col(column)).alias("value")
    ).count()
    summary = counts.selectExpr(
        "sum(count) AS table_rows", "collect_list(struct(value, count)) AS counts"
    )
    counts_with_total = summary.selectExpr("table_rows", "inline(counts)")
    hot_keys = counts_with_total.filter(
        f"value IS NOT NULL AND count >= {min_fraction}BD * table_rows"
    )
    return hot_keys.selectExpr(
        "string(value) AS key_value", "table_rows", "count AS estimated_rows"
    )


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find product and customer keys that skew joins by accounting for at least 1% of an order table or CDC log."""
    source = SourceFolder(spark, source_dir)

    def find_table_hot_keys(table: str, column: str) -> DataFrame:
        return find_hot_keys(source.table(table, column), column).selectExpr(
            f"'{table}' AS table_name", "*"
        )

    return union_by_name(
        run_concurrently(
            spark,
            *(partial(find_table_hot_keys, *pair) for pair in HOT_KEY_COLUMNS.items()),
        )
    )
