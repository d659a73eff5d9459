"""Control totals for validating and reconciling fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.money import FACT_AMOUNTS, TOTAL_TYPE
from tallyhouse.operators.rows import to_select_exprs

NET_SALES_MISMATCH = "NOT (net_sales <=> gross_sales - discount_amount)"

# SQL expressions, keyed by name, for totals that are additive across any partitioning of the rows.
ADDITIVE_TOTALS = {"row_count": "count(*)"} | {
    name: f"CAST(coalesce(sum({name}), 0) AS {TOTAL_TYPE})" for name in FACT_AMOUNTS
}


def profile_sales(lines_df: DataFrame) -> DataFrame:
    """Return one row with the additive totals, exact distinct order and product counts, and calculation error count.

    Each distinct count scans only its own column. A single aggregation would shuffle all the sums along with
    every order and product.
    """
    totals_df = lines_df.selectExpr(
        *to_select_exprs(ADDITIVE_TOTALS),
        f"count_if({NET_SALES_MISMATCH}) AS calculation_errors",
    )
    return totals_df.withColumns(distinct_counts(lines_df))


def distinct_counts(lines_df: DataFrame) -> dict[str, Column]:
    return {
        f"{name}_count": lines_df.selectExpr(f"count(DISTINCT {name}_id)").scalar()
        for name in ("order", "product")
    }


def require_no_calculation_errors(calculation_errors: int) -> None:
    if calculation_errors:
        raise DataQualityError(
            f"net sales differ from gross minus discount on {calculation_errors} lines"
        )


def build_validated_profile(lines_df: DataFrame) -> dict:
    """Return the sales profile as a dict. Raise if any row's net sales differ from gross minus discount."""
    report = profile_sales(lines_df).first().asDict()
    require_no_calculation_errors(report["calculation_errors"])
    return report


def require_same_totals(expected: dict, *subtotals: dict) -> None:
    """Raise unless the subtotals sum to the expected row count and amounts."""
    actual = {
        name: sum(subtotal[name] for subtotal in subtotals) for name in ADDITIVE_TOTALS
    }
    mismatches = [
        f"{name} is {value} instead of {expected[name]}"
        for name, value in actual.items()
        if value != expected[name]
    ]
    if mismatches:
        raise DataQualityError(f"totals do not reconcile: {'; '.join(mismatches)}")
