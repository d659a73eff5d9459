"""Reporting hierarchy and team sales rollups, based on the latest employee extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators.hierarchy import build_ancestor_paths, compute_subtree_totals
from tallyhouse.sources.sales import order_sales
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.source import Source, SourceFolder


def _get_manager_edges(source: Source) -> DataFrame:
    return source.newest_extract("employee").selectExpr(
        "employee_id AS node", "reports_to AS parent"
    )


def employee_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each employee's management chain from the root, flagging cycles and missing managers."""
    return build_ancestor_paths(
        _get_manager_edges(SourceFolder(spark, source_dir))
    ).selectExpr(
        "node AS employee_id",
        "status",
        "chain[0] AS top_id",
        "array_size(chain) - 1 AS depth",
        "chain",
    )


def employee_team_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each employee's own sales, with headcount, sales and orders rolled up over their reporting subtree."""
    source = SourceFolder(spark, source_dir)
    employee_sales = (
        order_sales(source)
        .groupBy(col("employee_id").alias("node"))
        .agg(total("net_sales"), count("*").alias("orders"))
    )
    employee_totals = (
        _get_manager_edges(source)
        .join(employee_sales, "node", "left")
        .fillna(0, ["net_sales", "orders"])
    )
    employee_totals = materialize(employee_totals.selectExpr("*", "1L AS members"))
    team_totals = compute_subtree_totals(
        employee_totals, ["members", "net_sales", "orders"]
    )
    return team_totals.join(
        employee_totals.selectExpr("node", "net_sales AS own_net_sales"), "node"
    ).selectExpr(
        "node AS employee_id",
        "members AS team_size",
        "own_net_sales",
        f"CAST(net_sales AS {TOTAL_TYPE}) AS team_net_sales",
        "orders AS team_orders",
    )
