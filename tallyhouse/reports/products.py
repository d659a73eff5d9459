"""Product reports on historical categories, price realization and stock cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr

from tallyhouse.functions.money import total
from tallyhouse.operators.history import join_as_of, compare_loads, versions
from tallyhouse.sources.sales import line_sales, with_category
from tallyhouse.sources.source import Source, SourceFolder

RECENT_DAYS = 90


def _lines_with_value_as_of_order(source: Source, column: str, alias: str) -> DataFrame:
    """Join lines to their product's `column` as of the order date. Unchanged values add no versions to the join."""
    history = versions(
        compare_loads(
            source.extracts("product", f"{column} AS {alias}"), ["product_id"], [alias]
        )
    )
    return join_as_of(line_sales(source), history, "product_id", "order_date")


def sales_by_category_as_was(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by category at order time and current category to show the effect of recategorization."""
    source = SourceFolder(spark, source_dir)
    lines = _lines_with_value_as_of_order(source, "category_id", "category_then")
    product_totals = lines.groupBy("product_id", "category_then").agg(
        count("*").alias("lines"), total("net_sales")
    )
    by_category_pair = with_category(product_totals, source).groupBy(
        "category_then", col("category_id").alias("category_now")
    )
    return by_category_pair.agg(F.sum("lines").alias("line_count"), total("net_sales"))


def list_price_realization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's net sales, after price cuts and discounts, as a fraction of order-date list value."""
    lines = _lines_with_value_as_of_order(
        SourceFolder(spark, source_dir), "unit_price", "list_price"
    )
    lines_with_list_value = lines.filter("list_price IS NOT NULL").selectExpr(
        "*", "list_price * quantity AS list_value"
    )
    product_totals = lines_with_list_value.groupBy("product_id").agg(
        count("*").alias("line_count"),
        expr("count_if(unit_price < list_price) AS below_list_lines"),
        total("list_value"),
        total("net_sales"),
    )
    return product_totals.selectExpr(
        "*", "try_divide(double(net_sales), double(list_value)) AS realization"
    )


def product_stock_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute days of stock cover from the last 90 days of sales, and flag products that need reordering."""
    source = SourceFolder(spark, source_dir)
    snapshot_date = (
        source.extracts("product")
        .selectExpr("CAST(max(extracted_at) AS date)")
        .scalar()
    )
    order_age_days = datediff(snapshot_date, col("order_date").cast("date"))
    recent_orders = source.table("order_headers").filter(
        order_age_days.between(0, RECENT_DAYS - 1)
    )
    lines = source.table("order_details").join(recent_orders, "order_id", "semi")
    units_sold = lines.groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    stock = source.newest_extract("product").selectExpr(
        "*",
        "coalesce(units_in_stock, 0L) + coalesce(units_on_order, 0L) AS available_units",
    )
    return stock.join(units_sold, "product_id", "left").selectExpr(
        "product_id",
        "supplier_id",
        "available_units",
        "coalesce(sold, 0) AS units_sold",
        f"if(sold > 0, available_units * {RECENT_DAYS} / sold, NULL) AS days_of_cover",
        "discontinued IS NOT TRUE AND available_units <= coalesce(reorder_level, 0) AS needs_reorder",
    )
