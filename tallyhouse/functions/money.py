"""Exact monetary arithmetic. Uses decimals, never doubles, and rounds to cents with HALF_UP (ties away from zero)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

PRICE_TYPE = "decimal(12,2)"
AMOUNT_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"

SALES_AMOUNTS = ("gross_sales", "discount_amount", "net_sales")
FACT_AMOUNTS = (*SALES_AMOUNTS, "allocated_freight")


def round_to_cents(amount: Column | str) -> Column:
    return F.round(amount, 2)


def with_amounts(lines: DataFrame, *, price_in_cents: bool = False) -> DataFrame:
    """Add gross, discount and net amounts to rows with `unit_price`, `quantity` and `discount`.

    The discount is computed from the rounded gross, so net is always exactly gross minus discount. Full loads
    use the unrounded unit price; the CDC pipeline sets `price_in_cents` to round it to cents first.
    """
    if price_in_cents:
        lines = lines.withColumn("unit_price", round_to_cents("unit_price"))
    return (
        lines.selectExpr("*", "round(unit_price * quantity, 2) AS gross_sales")
        .selectExpr("*", "round(gross_sales * discount, 2) AS discount_amount")
        .selectExpr("*", "gross_sales - discount_amount AS net_sales")
    )


def with_fact_amounts(lines: DataFrame, *, price_in_cents: bool = False) -> DataFrame:
    """Apply `with_amounts` and cast the price and amounts to the fact table column types."""
    column_types = {"unit_price": PRICE_TYPE} | dict.fromkeys(
        SALES_AMOUNTS, AMOUNT_TYPE
    )
    cast_exprs = {
        name: expr(f"CAST({name} AS {data_type})")
        for name, data_type in column_types.items()
    }
    return with_amounts(lines, price_in_cents=price_in_cents).withColumns(cast_exprs)


def allocate_freight(freight: Column | str, line_count: Column) -> Column:
    """Split an order's freight evenly across its lines. Null freight is 0; the rounding remainder is not allocated."""
    return round_to_cents(coalesce(freight, lit(0)) / line_count).cast(AMOUNT_TYPE)


def total(name: str) -> Column:
    """Sum a monetary column, keeping its name and returning 0 for empty input."""
    return expr(f"CAST(coalesce(sum({name}), 0) AS {TOTAL_TYPE})").alias(name)
