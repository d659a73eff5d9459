"""Denormalized and pre-aggregated sales exports for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, explode, expr, lit, trunc

from tallyhouse.functions.dates import month_label, quarter_label
from tallyhouse.functions.money import AMOUNT_TYPE, total
from tallyhouse.functions.text import strip_whitespace, stripped_or_null
from tallyhouse.operators.joins import lookup
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.sales import orders, priced_lines, with_category
from tallyhouse.sources.source import Source, SourceFolder
from tallyhouse.sources.store import Store


def denormalize_sales(source: Source) -> DataFrame:
    """Enrich each order line with the latest known dimension names.

    Names are joined to products and order headers first, so the lines themselves go through only two joins.
    """

    def with_dimension_name(
        df: DataFrame, entity: str, column: str, alias: str
    ) -> DataFrame:
        names = source.last_known(entity, column).selectExpr(
            f"{entity}_id", f"trim({column}) AS {alias}"
        )
        return lookup(df, names, f"{entity}_id")

    products = source.last_known(
        "product", "product_name", "category_id", "supplier_id"
    )
    products = with_dimension_name(
        products, "category", "category_name", "category_name"
    )
    products = with_dimension_name(
        products, "supplier", "company_name", "supplier_name"
    )
    headers = source.table("order_headers").withColumns(
        {
            "customer_id": strip_whitespace("customer_id"),
            "country": stripped_or_null("ship_country"),
        }
    )
    headers = with_dimension_name(headers, "customer", "company_name", "customer_name")
    headers = with_dimension_name(
        headers, "employee", "last_name", "employee_last_name"
    )
    return lookup(
        priced_lines(source).join(headers, "order_id"), products, "product_id"
    ).selectExpr(
        "order_id",
        "product_id",
        "CAST(order_date AS date) AS order_day",
        "trim(product_name) AS product_name",
        "category_name",
        "supplier_name",
        "customer_name",
        "employee_last_name",
        "country",
        f"CAST(net_sales AS {AMOUNT_TYPE}) AS net_sales",
    )


def build_sales_rollup(source: Source) -> DataFrame:
    """Aggregate net sales and exact order counts for all periods, with and without grouping by category and country.

    Each order has one month and one country, so order counts are additive across those dimensions. Orders can
    span categories, so each is counted up front, once per category and once overall. The sixteen grouping sets
    are then built from monthly aggregates rather than from sixteen copies of every line.
    """
    lines = with_category(priced_lines(source), source).select(
        "order_id", "category_id", "net_sales"
    )
    # There are nearly as many groups as lines, so map-side aggregation would hold a whole input split in memory.
    repartitioned_lines = lines.repartition(
        shuffle_partitions(source.spark), "order_id", "category_id"
    )
    order_category_sales = repartitioned_lines.groupBy("order_id", "category_id").agg(
        total("net_sales")
    )
    dated_sales = order_category_sales.join(
        orders(source).filter("full_date IS NOT NULL"), "order_id"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY order_id ORDER BY category_id) = 1 AS stands_for_order",
    )
    monthly_totals = dated_sales.groupBy(
        trunc("full_date", "month").alias("month"), "category_id", "country"
    ).agg(
        total("net_sales"),
        count("*").alias("in_category"),
        count_if("stands_for_order").alias("overall"),
    )
    category_levels = monthly_totals.selectExpr(
        "*", "explode(array(true, false)) AS by_category"
    ).withColumns(
        {
            "category_id": expr("if(by_category, category_id, NULL)"),
            "order_count": expr("if(by_category, in_category, overall)"),
        }
    )
    periods = array(
        lit("all"),
        expr("string(year(month))"),
        quarter_label("month"),
        month_label("month"),
    )
    rollup_levels = (
        category_levels.withColumn("period", explode(periods))
        .selectExpr("*", "explode(array(true, false)) AS by_country")
        .withColumn("country", expr("if(by_country, country, NULL)"))
    )
    return rollup_levels.groupBy(
        "period", "by_category", "category_id", "by_country", "country"
    ).agg(total("net_sales"), F.sum("order_count").alias("order_count"))


def sales_star_export(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the denormalized order line table, including product, category, supplier, customer and employee names."""
    return (
        Store.at(spark, target_dir)
        .report("sales_star")
        .replace(denormalize_sales(SourceFolder(spark, source_dir)))
    )


def sales_rollup(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the rollup table of sales by year, quarter, month, category and country."""
    return (
        Store.at(spark, target_dir)
        .report("sales_rollup")
        .replace(build_sales_rollup(SourceFolder(spark, source_dir)))
    )
