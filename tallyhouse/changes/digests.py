"""CDC log summaries for downstream consumers: net changes, an audit trail and customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.changes.logs import (
    AFTER_UPDATE,
    BEFORE_UPDATE,
    CUSTOMER_LOG,
    DELETE,
    EFFECTIVE_CHANGE_FILTER,
    HEADER_LOG,
    INSERT,
    LINE_LOG,
    POSITION_COLUMNS,
    STEP_EXPR,
    UPSERT_FILTER,
    clean_changes,
    deduplicate_changes,
)
from tallyhouse.functions.text import normalized
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.source import SourceFolder
from tallyhouse.sources.store import Store
from tallyhouse.warehouse.members import normalize_customers


def cdc_net_line_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the net insert, update or delete per order line, omitting lines that were inserted and then deleted."""
    changes = deduplicate_changes(SourceFolder(spark, source_dir).table(LINE_LOG.table))
    change_struct = (
        "struct(start_lsn, seq_val, operation, unit_price, quantity, discount)"
    )
    lines = changes.groupBy(*LINE_LOG.key).agg(
        expr(
            f"min(struct(start_lsn, seq_val, operation)).operation <> {INSERT} AS existed"
        ),
        expr(f"max({change_struct}) FILTER (WHERE {EFFECTIVE_CHANGE_FILTER}) AS last"),
        expr(f"count_if({EFFECTIVE_CHANGE_FILTER}) AS change_count"),
    )
    return lines.filter(
        f"change_count > 0 AND (existed OR last.operation <> {DELETE})"
    ).selectExpr(
        *LINE_LOG.key,
        "last.unit_price",
        "last.quantity",
        "last.discount",
        f"CASE WHEN last.operation = {DELETE} THEN 'D' WHEN existed THEN 'U' ELSE 'I' END AS net_operation",
        "last.start_lsn",
        "last.seq_val",
        "change_count",
    )


def cdc_order_column_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the changed columns and freight delta for each order update; both are null without a before-image."""
    changes = SourceFolder(spark, source_dir).table(HEADER_LOG.table)
    latest_image_expr = f"max_by(struct({', '.join(HEADER_LOG.columns)}), processed_at)"
    updates = (
        changes.filter(f"operation IN ({BEFORE_UPDATE}, {AFTER_UPDATE})")
        .groupBy(*POSITION_COLUMNS)
        .agg(
            expr(
                f"{latest_image_expr} FILTER (WHERE operation = {BEFORE_UPDATE}) AS old"
            ),
            expr(
                f"{latest_image_expr} FILTER (WHERE operation = {AFTER_UPDATE}) AS new"
            ),
        )
    )
    changed_columns_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in HEADER_LOG.columns
    )
    return updates.filter("new IS NOT NULL").selectExpr(
        *POSITION_COLUMNS,
        "new.order_id",
        f"if(old IS NULL, NULL, array_compact(array({changed_columns_sql}))) AS changed_columns",
        "CAST(if(old IS NULL, NULL, coalesce(new.freight, 0) - coalesce(old.freight, 0)) AS decimal(13,4))"
        " AS freight_change",
    )


def build_customer_history(raw_changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 customer versions bounded by log positions.

    Updates that leave the normalized values unchanged do not create a new version.
    """
    timeline = Timeline.of(
        normalized(raw_changes.selectExpr("customer_id", STEP_EXPR), "customer_id"),
        "customer_id",
    )
    key_column, *attributes = CUSTOMER_LOG.columns
    state_expr = f"struct({UPSERT_FILTER} AS present, {', '.join(attributes)})"
    changes = normalize_customers(clean_changes(raw_changes)).selectExpr(
        key_column, *POSITION_COLUMNS, STEP_EXPR, f"{state_expr} AS state"
    )
    transitions = (
        timeline.before(changes, nearest={"old": "state"})
        .filter("NOT state <=> old")
        .drop("old")
    )
    transitions = timeline.before(
        transitions, total={"older_versions": "int(state.present)"}
    )
    transitions = timeline.after(
        transitions, nearest={"closing": "struct(start_lsn, seq_val)"}
    )
    return transitions.filter("state.present").selectExpr(
        key_column,
        "older_versions + 1 AS version",
        *(f"state.{name}" for name in attributes),
        "start_lsn AS from_lsn",
        "seq_val AS from_seq_val",
        "closing.start_lsn AS to_lsn",
        "closing.seq_val AS to_seq_val",
        "tinyint(closing IS NULL) AS is_current",
    )


@scratch_scope()
def cdc_customer_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write customer history from the CDC log, including deletes and intraday values that nightly extracts miss."""
    history = build_customer_history(
        SourceFolder(spark, source_dir).table(CUSTOMER_LOG.table)
    )
    return (
        Store.at(spark, target_dir).warehouse("customer_log_history").replace(history)
    )
