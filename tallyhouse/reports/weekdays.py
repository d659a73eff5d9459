"""Sales by day of the week, based on the calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from tallyhouse.functions.money import total
from tallyhouse.sources.sales import order_sales
from tallyhouse.sources.scratch import materialize_with_metrics
from tallyhouse.sources.source import SourceFolder
from tallyhouse.staging.dimensions import build_calendar


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate orders, net sales, total days and days without orders by year and day of the week.

    Every calendar date from the first sale to the last is included, so daily averages cover days without orders.
    """
    orders = order_sales(SourceFolder(spark, source_dir)).filter(
        "full_date IS NOT NULL"
    )
    daily_sales = orders.groupBy("full_date").agg(
        count("*").alias("orders"), total("net_sales")
    )
    daily_sales, date_range = materialize_with_metrics(
        daily_sales, first="min(full_date)", last="max(full_date)"
    )
    calendar = build_calendar(spark).filter(
        col("full_date").between(lit(date_range["first"]), lit(date_range["last"]))
    )
    return (
        calendar.join(daily_sales, "full_date", "left")
        .groupBy("year_number", "day_of_week", "day_name", "is_weekend")
        .agg(
            expr("count(*) AS day_count"),
            expr("count_if(orders IS NULL) AS idle_days"),
            expr("coalesce(sum(orders), 0) AS order_count"),
            total("net_sales"),
        )
    )
