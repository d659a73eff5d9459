"""Dashboard panels computed directly from the source, for validating a dashboard or running without a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dashboards import figures
from tallyhouse.functions.text import normalized
from tallyhouse.sources.sales import order_sales, product_sales
from tallyhouse.sources.source import SourceFolder


def dash_sales_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the four headline KPIs: net sales, gross sales, discounts and order count."""
    return figures.overview(order_sales(SourceFolder(spark, source_dir)))


def dash_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gross sales, discounts and net sales for each day with orders."""
    return figures.by_day(order_sales(SourceFolder(spark, source_dir)))


def dash_sales_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net sales for each calendar quarter with orders."""
    return figures.by_quarter(order_sales(SourceFolder(spark, source_dir)))


def dash_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net sales by current product category."""
    source = SourceFolder(spark, source_dir)
    products = source.last_known("product", "category_id")
    categories = source.last_known("category", "category_name")
    return figures.by_category(product_sales(source), products, categories)


def dash_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by net sales, breaking ties by smallest id."""
    source = SourceFolder(spark, source_dir)
    return figures.top_products(
        product_sales(source), source.last_known("product", "product_name")
    )


def dash_sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net sales by ship-to country."""
    return figures.by_country(order_sales(SourceFolder(spark, source_dir)))


def dash_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten customers by net sales, breaking ties by smallest id."""
    source = SourceFolder(spark, source_dir)
    top_customers = figures.top_customers(
        order_sales(source), source.last_known("customer", "company_name")
    )
    return normalized(top_customers, "company_name")


def dash_employee_operations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net sales, order count and allocated freight per employee."""
    source = SourceFolder(spark, source_dir)
    return figures.by_employee(
        order_sales(source), source.last_known("employee", "first_name", "last_name")
    )


def dash_average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return net sales divided by the number of orders with at least one line."""
    return figures.average_order_value(order_sales(SourceFolder(spark, source_dir)))
