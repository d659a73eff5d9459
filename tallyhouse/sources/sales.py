"""Sales views over the source tables. They include every line with a header, even if its dimension ids are unknown.

Each view aggregates lines as far as possible before joining them to the headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.money import (
    SALES_AMOUNTS,
    allocate_freight,
    total,
    with_amounts,
)
from tallyhouse.functions.text import stripped_or_null
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.source import Source


def orders(source: Source) -> DataFrame:
    """Return order headers with a stripped `customer_id` and `country`, and a `full_date`.

    Blank ids and countries become null, as do dates outside the calendar range.
    """
    return source.table("order_headers").withColumns(
        {
            "customer_id": stripped_or_null("customer_id"),
            "country": stripped_or_null("ship_country"),
            "full_date": to_calendar_date("order_date"),
        }
    )


def priced_lines(source: Source) -> DataFrame:
    return with_amounts(source.table("order_details"))


def line_sales(source: Source) -> DataFrame:
    """Return one row per order line, with its amounts and the columns of `orders`."""
    return priced_lines(source).join(orders(source), "order_id")


def order_sales(source: Source) -> DataFrame:
    """Return one row per order that has lines, with the columns of `orders`, `line_count` and the four amount totals."""
    order_totals = (
        priced_lines(source)
        .groupBy("order_id")
        .agg(count("*").alias("line_count"), *map(total, SALES_AMOUNTS))
    )
    allocated_freight = allocate_freight("freight", col("line_count")) * col(
        "line_count"
    )
    return order_totals.join(orders(source), "order_id").withColumn(
        "allocated_freight", allocated_freight
    )


def product_sales(source: Source) -> DataFrame:
    """Return total net sales for each product sold."""
    return line_sales(source).groupBy("product_id").agg(total("net_sales"))


def with_category(df: DataFrame, source: Source) -> DataFrame:
    """Add the latest known `category_id` for each row's product."""
    return lookup(df, source.last_known("product", "category_id"), "product_id")
