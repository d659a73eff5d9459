"""Reconcile the fact table against its sources.

These reports read the stored tables. If the fact table does not exist, the regular jobs load it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.changes.logs import HEADER_LOG, LINE_LOG
from tallyhouse.changes.replicas import apply_changes_to_snapshot
from tallyhouse.functions.money import (
    FACT_AMOUNTS,
    TOTAL_TYPE,
    total,
    with_fact_amounts,
)
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.cycle import stored_fact
from tallyhouse.plans.nightly import ensure_fact_sales_loaded
from tallyhouse.quality.profile import profile_sales
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.source import SourceFolder
from tallyhouse.sources.store import Store
from tallyhouse.staging.fact import (
    LINE_KEY,
    PLACEHOLDER_KEY,
    build_placeholder_dimensions,
    build_fact_lines,
    with_freight_share,
)
from tallyhouse.warehouse.fact import FactSnapshot

METRICS = ("row_count", "order_count", "product_count", *FACT_AMOUNTS)


def reconcile_layers(
    source_df: DataFrame, staging_df: DataFrame, warehouse_df: DataFrame
) -> DataFrame:
    """Return one row per metric with its value in each layer and whether each layer matches the one upstream."""
    layers = {
        "source_value": source_df,
        "staging_value": staging_df,
        "warehouse_value": warehouse_df,
    }
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS {TOTAL_TYPE})" for name in METRICS
    )
    metrics_df = union_by_name(
        profile_sales(df).selectExpr(
            f"stack({len(METRICS)}, {stack_args}) AS (metric, {name})"
        )
        for name, df in layers.items()
    )
    return (
        metrics_df.groupBy("metric")
        .agg(*(F.max(name).alias(name) for name in layers))
        .selectExpr(
            "*",
            "staging_value = source_value AS staging_matches",
            "warehouse_value = staging_value AS warehouse_matches",
        )
    )


def fact_reconcile_totals(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compare control totals of the source, staging fact and warehouse baseline. Quarantined lines show as differences."""
    source = SourceFolder(spark, source_dir)
    store = Store.at(spark, target_dir)
    ensure_fact_sales_loaded(source, store)
    lines_df = build_fact_lines(source, build_placeholder_dimensions(source)).filter(
        "has_header"
    )
    # Materialize because profiling scans its input three times.
    source_df = materialize(lines_df.select(*LINE_KEY, *FACT_AMOUNTS), dense=True)
    baseline_df = (
        FactSnapshot.of(store)
        .without_versions()
        .rows()
        .filter(f"sales_key <> {PLACEHOLDER_KEY}")
    )
    return reconcile_layers(source_df, store.staging("fact_sales").read(), baseline_df)


def cdc_reload_reconcile(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return the lines that differ between the CDC-maintained fact and a full reload of the updated source."""
    source = SourceFolder(spark, source_dir)
    merged_df = apply_changes_to_snapshot(
        source.table("order_details"), LINE_LOG, source.table(LINE_LOG.table)
    )
    # The lines are both counted and compared; materialize them to avoid merging the CDC log twice.
    lines_df = materialize(
        with_fact_amounts(merged_df).select(*LINE_KEY, "net_sales"), dense=True
    )
    headers_df = apply_changes_to_snapshot(
        source.table("order_headers", "order_id", "freight"),
        HEADER_LOG,
        source.table(HEADER_LOG.table),
    )
    reloaded_df = lines_df.join(with_freight_share(headers_df, lines_df), "order_id")

    def select_amounts(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            *LINE_KEY,
            f"net_sales AS {prefix}_net",
            f"allocated_freight AS {prefix}_freight",
        )

    fact = stored_fact(source, Store.at(spark, target_dir))
    comparison_df = select_amounts(fact.live_lines(), "fact").join(
        select_amounts(reloaded_df, "fresh"), list(LINE_KEY), "full"
    )
    return comparison_df.selectExpr(
        *LINE_KEY,
        """CASE WHEN fact_net IS NULL THEN 'missing'
                WHEN fresh_net IS NULL THEN 'extra'
                WHEN fact_net <> fresh_net THEN 'amount'
                WHEN fact_freight <> fresh_freight THEN 'freight' END AS difference""",
        "fact_net",
        "fresh_net",
        "fact_freight",
        "fresh_freight",
    ).filter("difference IS NOT NULL")


def sales_restatement_by_month(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compare monthly line counts and net sales between the baseline and the fact with CDC changes applied."""
    fact = stored_fact(SourceFolder(spark, source_dir), Store.at(spark, target_dir))
    snapshots = {
        "baseline": fact.without_versions().rows(),
        "current": fact.live_lines(),
    }
    net_sales_df = union_by_name(
        df.selectExpr(
            "int(order_date_key div 100) AS month_key", f"net_sales AS {name}_net"
        )
        for name, df in snapshots.items()
    )
    monthly_df = net_sales_df.groupBy("month_key").agg(
        *(count(f"{name}_net").alias(f"{name}_lines") for name in snapshots),
        *(total(f"{name}_net") for name in snapshots),
    )
    return monthly_df.selectExpr(
        "*", f"CAST(current_net - baseline_net AS {TOTAL_TYPE}) AS net_change"
    )
