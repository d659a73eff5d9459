"""Audit foreign keys and column length limits, which file storage does not enforce."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tallyhouse.functions.dates import ORDER_DATES, in_calendar
from tallyhouse.functions.text import strip_whitespace
from tallyhouse.operators.rows import union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.source import Source, SourceFolder

# Maximum lengths, in characters, of the string columns in the staging database.
_COMPANY_LENGTH_LIMITS = {
    "company_name": 100,
    "contact_name": 100,
    "contact_title": 100,
    "address": 255,
    "city": 100,
    "region": 100,
    "postal_code": 20,
    "country": 100,
    "phone": 50,
    "fax": 50,
}
LENGTH_LIMITS = {
    "customer_extracts": {"customer_id": 10, **_COMPANY_LENGTH_LIMITS},
    "supplier_extracts": _COMPANY_LENGTH_LIMITS,
    "employee_extracts": {
        "last_name": 20,
        "first_name": 20,
        "title": 50,
        "title_of_courtesy": 30,
        "address": 100,
        "city": 50,
        "region": 50,
        "postal_code": 20,
        "country": 50,
        "home_phone": 30,
        "phone_extension": 10,
    },
    "product_extracts": {"product_name": 255, "quantity_per_unit": 100},
    "category_extracts": {"category_name": 100},
}


def _count_values(df: DataFrame, column: Column) -> DataFrame:
    """Count the occurrences of each value. Joining these counts instead of the raw rows avoids skew from hot keys."""
    return df.groupBy(column.alias("value")).agg(count("*").alias("uses"))


def _summarize_violations(
    relation: str, counts_df: DataFrame, has_parent: Column
) -> DataFrame:
    orphan_condition = "value IS NOT NULL AND NOT known"
    return counts_df.withColumn("known", has_parent).selectExpr(
        f"'{relation}' AS relation",
        "coalesce(sum(uses), 0) AS checked_rows",
        "coalesce(sum(uses) FILTER (WHERE value IS NULL), 0) AS null_rows",
        f"coalesce(sum(uses) FILTER (WHERE {orphan_condition}), 0) AS orphan_rows",
        f"count_if({orphan_condition}) AS orphan_values",
    )


def audit_foreign_key(
    relation: str, df: DataFrame, foreign_key: Column, parent_ids_df: DataFrame
) -> DataFrame:
    """Return one row of null and orphan counts for a foreign key. `parent_ids_df` must contain distinct IDs."""
    counts_df = _count_values(df, foreign_key).join(
        parent_ids_df.toDF("parent_id"), expr("value = parent_id"), "left"
    )
    return _summarize_violations(relation, counts_df, expr("parent_id IS NOT NULL"))


def referential_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls and orphans for each of the ten foreign keys that the warehouse depends on."""
    source = SourceFolder(spark, source_dir)
    headers_df = source.table("order_headers")
    lines_df = source.table("order_details")
    products_df = source.newest_extract("product")
    employees_df = source.newest_extract("employee")

    def get_ids(entity: str) -> DataFrame:
        return source.newest_extract(entity).select(f"{entity}_id")

    return union_by_name(
        [
            audit_foreign_key(
                "line_order", lines_df, col("order_id"), headers_df.select("order_id")
            ),
            audit_foreign_key(
                "line_product", lines_df, col("product_id"), get_ids("product")
            ),
            audit_foreign_key(
                "order_customer",
                headers_df,
                strip_whitespace("customer_id"),
                get_ids("customer"),
            ),
            audit_foreign_key(
                "order_employee", headers_df, col("employee_id"), get_ids("employee")
            ),
            *(
                _summarize_violations(
                    name,
                    _count_values(headers_df, col(name).cast("date")),
                    in_calendar("value"),
                )
                for name in ORDER_DATES
            ),
            audit_foreign_key(
                "product_supplier", products_df, col("supplier_id"), get_ids("supplier")
            ),
            audit_foreign_key(
                "product_category", products_df, col("category_id"), get_ids("category")
            ),
            audit_foreign_key(
                "employee_manager", employees_df, col("reports_to"), get_ids("employee")
            ),
        ]
    )


def audit_lengths(source: Source, table: str) -> DataFrame:
    """Return one row of statistics per length-limited column, computed in a single pass. Raise on a schema mismatch."""
    source.verify(table)
    stats_exprs = ", ".join(
        f"""struct('{name}' AS column_name, {limit} AS length_limit, count(*) AS checked_rows,
                   count_if({name} IS NULL) AS null_rows, count_if(length({name}) > {limit}) AS too_long_rows,
                   max(length({name})) AS longest)"""
        for name, limit in LENGTH_LIMITS[table].items()
    )
    stats_df = source.table(table).selectExpr(f"array({stats_exprs}) AS findings")
    return stats_df.selectExpr(f"'{table}' AS table_name", "inline(findings)")


def column_contract_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the schema of every extract and count the values that exceed their staging column's length limit."""
    source = SourceFolder(spark, source_dir)
    return union_by_name(
        run_concurrently(
            spark, *(partial(audit_lengths, source, table) for table in LENGTH_LIMITS)
        )
    )
