"""Freight allocation and shipping performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.functions.dates import ORDER_DATES, to_calendar_date
from tallyhouse.functions.money import AMOUNT_TYPE, round_to_cents, allocate_freight
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.sales import order_sales
from tallyhouse.sources.source import SourceFolder


def freight_allocation_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose allocated freight differs from the charge because line shares are rounded to cents."""
    orders = order_sales(SourceFolder(spark, source_dir)).select(
        "order_id",
        "line_count",
        round_to_cents(expr("coalesce(freight, 0)"))
        .cast(AMOUNT_TYPE)
        .alias("order_freight"),
        allocate_freight("freight", col("line_count")).alias("line_share"),
        col("allocated_freight").cast(AMOUNT_TYPE),
    )
    return orders.selectExpr(
        "*", f"CAST(allocated_freight - order_freight AS {AMOUNT_TYPE}) AS drift"
    ).filter("drift <> 0")


def freight_exact_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-line freight that sums exactly to the order's charge, alongside the fact table's equal share.

    Remainder cents are assigned one each to the lines with the lowest product ids.
    """
    source = SourceFolder(spark, source_dir)
    # Flip the sign bit so the hex strings sort in the same order as the signed ids.
    sort_key_expr = "lpad(hex(product_id ^ shiftleft(1L, 63)), 16, '0') AS step"
    lines = source.table("order_details", "order_id", "product_id", sort_key_expr)
    charges = (
        source.table("order_headers")
        .join(lines.groupBy("order_id").count(), "order_id")
        .select(
            "order_id",
            "count",
            expr("bigint(round(coalesce(freight, 0), 2) * 100) AS charge"),
            allocate_freight("freight", col("count")).alias("equal_share"),
        )
    )
    ranked_lines = Timeline.of(lines, "order_id").before(
        lines, total={"earlier_lines": "1"}
    )
    remainder_cent_expr = (
        "if(earlier_lines < abs(charge) % count, bigint(sign(charge)), 0)"
    )
    exact_share_expr = f"CAST((charge div count + {remainder_cent_expr}) * 0.01 AS {AMOUNT_TYPE}) AS exact_share"
    lines_with_charges = lookup(ranked_lines, charges, "order_id").filter(
        "charge IS NOT NULL"
    )
    return lines_with_charges.selectExpr(
        "order_id", "product_id", "equal_share", exact_share_expr
    )


def shipping_timeliness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize days to ship and late orders by carrier and order month.

    Orders shipped before their order date are counted separately and excluded from the average.
    """
    headers = SourceFolder(spark, source_dir).table("order_headers")
    dated_orders = headers.withColumns(
        {column: to_calendar_date(column) for column in ORDER_DATES}
    ).filter("order_date IS NOT NULL")
    return dated_orders.groupBy(
        expr("year(order_date) * 100 + month(order_date) AS month_key"), "ship_via"
    ).agg(
        expr("count(*) AS order_count"),
        expr("count(shipped_date) AS shipped_orders"),
        expr("count_if(shipped_date > required_date) AS late_orders"),
        expr("count_if(shipped_date < order_date) AS shipped_before_order"),
        expr(
            "avg(datediff(shipped_date, order_date)) FILTER (WHERE shipped_date >= order_date)"
        ).alias("average_days_to_ship"),
    )
