"""Customer entity resolution and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trunc

from tallyhouse.functions.addresses import ADDRESS
from tallyhouse.functions.dates import quarter_label
from tallyhouse.functions.money import total
from tallyhouse.functions.text import normalized
from tallyhouse.operators.components import find_component_roots
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.sales import order_sales
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.source import SourceFolder

# Minimum digits in a valid phone number. Shorter values are placeholders or extensions.
PHONE_DIGITS = 7


def assign_duplicate_groups(accounts: DataFrame) -> DataFrame:
    """Label each account with the minimum id in its connected component, matching on address or phone.

    Accounts that share a match key are linked to the one with the minimum id rather than pairwise, so the
    number of edges grows linearly with the number of accounts.
    """
    match_keys = (
        normalized(accounts, *ADDRESS)
        .selectExpr("*", "regexp_replace(phone, '[^0-9]', '') AS digits")
        .selectExpr(
            "customer_id",
            f"""explode(array(if(address IS NULL, NULL, to_json(struct({', '.join(ADDRESS)}))),
                              if(length(digits) >= {PHONE_DIGITS}, digits, NULL))) AS trait""",
        )
        .filter("trait IS NOT NULL")
    )
    match_keys = materialize(match_keys)
    key_stats = match_keys.groupBy("trait").agg(
        F.min("customer_id").alias("first_holder"), count("*").alias("holders")
    )
    edges = lookup(match_keys, key_stats.filter("holders > 1"), "trait").select(
        "customer_id", "first_holder"
    )
    roots = find_component_roots(edges).toDF("customer_id", "root")
    account_groups = accounts.join(roots, "customer_id", "left").selectExpr(
        "customer_id", "coalesce(root, customer_id) AS group_id"
    )
    duplicate_counts = roots.groupBy(col("root").alias("group_id")).count()
    return lookup(account_groups, duplicate_counts, "group_id").selectExpr(
        *account_groups.columns, "coalesce(count, 0) + 1 AS group_size"
    )


def customer_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group duplicate accounts in the latest extract by transitive matches on address or phone number."""
    return assign_duplicate_groups(
        SourceFolder(spark, source_dir).newest_extract("customer")
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute quarterly active customers and net sales for each cohort, defined by first order quarter."""
    orders = order_sales(SourceFolder(spark, source_dir)).filter(
        "customer_id IS NOT NULL AND full_date IS NOT NULL"
    )
    quarterly_sales = orders.groupBy(
        "customer_id", trunc("full_date", "quarter").alias("quarter")
    ).agg(total("net_sales"))
    # Both windows run after aggregating by quarter, so partition size is bounded by the number of calendar quarters.
    cohort_sales = quarterly_sales.selectExpr(
        "*", "min(quarter) OVER (PARTITION BY customer_id) AS first_quarter"
    )
    cohort_totals = cohort_sales.groupBy(
        quarter_label("first_quarter").alias("cohort"),
        expr("int(months_between(quarter, first_quarter) / 3) AS quarters_since"),
    ).agg(count("*").alias("active_customers"), total("net_sales"))
    return cohort_totals.selectExpr(
        "cohort",
        "quarters_since",
        "max(active_customers) OVER (PARTITION BY cohort) AS cohort_size",
        "active_customers",
        "net_sales",
    )
