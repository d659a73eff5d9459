"""Reprocess the lines quarantined by the nightly load, using the CDC changes that have arrived since."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.changes.keys import with_key
from tallyhouse.changes.logs import DELETE, FACT_LOGS, HEADER_LOG, LINE_LOG, CdcLog
from tallyhouse.changes.readers import landed_fact_logs
from tallyhouse.changes.replicas import apply_changes_to_snapshot, get_latest_changes
from tallyhouse.functions.addresses import ADDRESS, with_ship_address
from tallyhouse.functions.money import with_fact_amounts
from tallyhouse.functions.positions import above
from tallyhouse.functions.text import normalized, trimmed
from tallyhouse.operators.joins import bitmap_semi_join, lookup
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.cycle import catch_up
from tallyhouse.repairs.member_keys import logged_customers, with_member_key
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, materialize_and_cleanup
from tallyhouse.sources.source import Source, SourceFolder
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import retried_on_conflict
from tallyhouse.staging.fact import (
    DIMENSION_KEYS,
    LINE_KEY,
    LINE_COLUMNS,
    REQUIRED_DIMENSIONS,
    PLACEHOLDER_KEY,
    conform_orders,
    with_freight_share,
)
from tallyhouse.warehouse.dimensions import current_members
from tallyhouse.warehouse.fact import FactSnapshot, as_baseline

logger = logging.getLogger(__name__)

# Validation checks in evaluation order, as (reason, failure condition, lookup value).
_CHECKS = (
    ("header", "has_header IS NULL", "order_id"),
    ("product", "product_key IS NULL", "product_id"),
    ("customer", "customer_key IS NULL AND is_logged IS NULL", "customer_id"),
    ("employee", "employee_key IS NULL", "employee_id"),
    ("order_date", "order_date_key IS NULL", "date(order_date)"),
)
_FAILURE_CASES = " ".join(
    f"WHEN {condition} THEN struct('{reason}' AS reason, string({value}) AS failed_value)"
    for reason, condition, value in _CHECKS
)
_STATUS_EXPR = """
    CASE WHEN versioned THEN 'superseded'
         WHEN NOT versioned THEN 'loaded'
         WHEN quantity IS NULL OR order_deleted THEN 'deleted'
         WHEN failure IS NOT NULL THEN 'waiting'
         ELSE 'loaded' END"""


@retried_on_conflict
def replay_quarantine(source: Source, store: Store) -> DataFrame:
    """Load the quarantined lines that now pass validation, and return every quarantined line with its `status`.

    A line is 'superseded' if CDC apply has versioned it, 'deleted' if it or its order was deleted at source, 'waiting'
    with a `reason` if it still fails a check, and otherwise 'loaded'. Only waiting lines stay in quarantine. The
    fact is published first, so a retry after a partial run finds the loaded lines there and does not duplicate them.
    """
    fact = catch_up(source, store)
    staging_quarantine = store.quarantine("staging_fact")
    warehouse_quarantine = store.quarantine("warehouse_fact")
    staging_manifest = staging_quarantine.manifest()
    warehouse_manifest = warehouse_quarantine.manifest()
    undated_df = warehouse_quarantine.read(warehouse_manifest)
    quarantined_keys_df = union_by_name(
        df.select(*LINE_KEY)
        for df in (staging_quarantine.read(staging_manifest), undated_df)
    ).distinct()
    classified_df = materialize_and_cleanup(
        lambda: _classify_quarantined_lines(
            materialize(quarantined_keys_df), fact, source, store
        )
    )

    inserts_df = classified_df.filter(
        "status = 'loaded' AND versioned IS NULL"
    ).selectExpr("*", f"{PLACEHOLDER_KEY}L AS sales_key")
    draft = fact.table.draft_append(as_baseline(inserts_df), onto=fact.state)
    if draft.row_count:
        draft.publish()

    status_counts = dict(classified_df.groupBy("status").count().collect())
    logger.info("replayed the quarantine: %s", status_counts)
    waiting_df = classified_df.filter("status = 'waiting'").select(
        *LINE_KEY, "failure.*"
    )
    staging_quarantine.draft_merge(
        waiting_df, quarantined_keys_df, onto=staging_manifest
    ).publish(report=status_counts)
    delete_keys_df = classified_df.filter(
        "NOT (status = 'waiting' AND failure.reason = 'order_date')"
    ).select(*LINE_KEY)
    warehouse_quarantine.draft_merge(
        undated_df.limit(0), delete_keys_df, onto=warehouse_manifest
    ).publish()

    value_exprs = (
        f"if(status = 'loaded', {name}, NULL) AS {name}"
        for name in LINE_COLUMNS
        if name not in LINE_KEY
    )
    return classified_df.selectExpr(
        *LINE_KEY,
        "status",
        "if(status = 'waiting', failure.reason, NULL) AS reason",
        *value_exprs,
    )


def _classify_quarantined_lines(
    quarantined_keys_df: DataFrame, fact: FactSnapshot, source: Source, store: Store
) -> DataFrame:
    """Return each quarantined line's current source values, dimension keys, first `failure` and `status`."""
    order_ids_df = materialize(quarantined_keys_df.select("order_id").distinct())
    log_readers = landed_fact_logs(source)

    def read_changes(log: CdcLog) -> DataFrame:
        return materialize(log_readers[log].of_orders(order_ids_df, above(None)))

    changes_by_log = dict(
        zip(
            FACT_LOGS,
            run_concurrently(
                store.spark, *(partial(read_changes, log) for log in FACT_LOGS)
            ),
        )
    )
    headers_df, lines_df = (
        apply_changes_to_snapshot(
            bitmap_semi_join(source.table(table), order_ids_df, "order_id"),
            log,
            changes_by_log[log],
        )
        for table, log in (("order_headers", HEADER_LOG), ("order_details", LINE_LOG))
    )
    deleted_orders_df = get_latest_changes(
        changes_by_log[HEADER_LOG], HEADER_LOG, ["order_id"]
    ).filter(f"operation = {DELETE}")
    existing_df = bitmap_semi_join(
        fact.around(order_ids_df).rows(), order_ids_df, "order_id"
    ).join(quarantined_keys_df, list(LINE_KEY), "semi")

    df = lookup(quarantined_keys_df, with_fact_amounts(lines_df), *LINE_KEY)
    df = lookup(
        df, with_freight_share(conform_orders(headers_df), lines_df), "order_id"
    )
    df = lookup(
        df,
        deleted_orders_df.selectExpr("order_id", "true AS order_deleted"),
        "order_id",
    )
    df = lookup(
        df,
        existing_df.groupBy(*LINE_KEY).agg(
            expr("count(source_table) > 0 AS versioned")
        ),
        *LINE_KEY,
    )
    checked_df = _with_dimension_keys(df, source, store).selectExpr(
        "*", f"CASE {_FAILURE_CASES} END AS failure"
    )
    return checked_df.selectExpr(
        *LINE_COLUMNS,
        *DIMENSION_KEYS,
        "versioned",
        "failure",
        f"{_STATUS_EXPR} AS status",
    )


def _with_dimension_keys(df: DataFrame, source: Source, store: Store) -> DataFrame:
    """Add the four dimension keys and `is_logged`, since a customer in the CDC log is valid before any extract has it."""
    for name in REQUIRED_DIMENSIONS:
        df = with_member_key(df, store, name)
    with_address_df = trimmed(with_ship_address(df), *ADDRESS).withColumn(
        "known_as", col("customer_id")
    )
    with_keys_df = with_key(
        with_address_df, "geography", {"geography": current_members(store, "geography")}
    )
    cdc_customers_df = logged_customers(source).selectExpr(
        "customer_id AS known_as", "true AS is_logged"
    )
    return lookup(normalized(with_keys_df, "known_as"), cdc_customers_df, "known_as")


def quarantine_replay(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the quarantined lines whose header or dimension member has since arrived, and report every line's status."""
    return replay_quarantine(
        SourceFolder(spark, source_dir), Store.at(spark, target_dir)
    )
