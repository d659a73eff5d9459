"""Sequencing of order header and line changes, and as-of joins from lines to headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.changes.checkpoints import APPLY, require_apply_positions, standing
from tallyhouse.changes.logs import (
    CHANGE_KEY,
    FACT_LOGS,
    HEADER_LOG,
    LINE_LOG,
    UPSERT_FILTER,
    clean_changes,
    deduplicate_changes,
)
from tallyhouse.functions.positions import above
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.operators.rows import get_latest_records, union_by_name
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.source import SourceFolder

# At the same log position, the header becomes visible first, then line changes are applied, then the header change.
VISIBLE_STEP_EXPR = "concat(start_lsn, seq_val, 'a', operation) AS step"
APPLY_STEP_EXPRS = {
    LINE_LOG: "concat(start_lsn, seq_val, 'b', operation) AS step",
    HEADER_LOG: "concat(start_lsn, seq_val, 'c', operation) AS step",
}


def with_header_as_of(
    events: DataFrame, headers: DataFrame, header_expr: str, timeline: Timeline
) -> DataFrame:
    """Add `as_of`: the SQL `header_expr` evaluated on the order's latest header change at or before each event.

    Lines are sometimes logged before their header. These fall back to the order's latest header overall, which
    is duplicated at the start of the order's timeline for that purpose. `as_of` is null if there is no header.
    """
    header_versions = headers.selectExpr(
        "order_id", VISIBLE_STEP_EXPR, f"{header_expr} AS _header"
    )
    fallback_headers = get_latest_records(
        header_versions, ["order_id"], "step"
    ).selectExpr("order_id", "'' AS step", "_header")
    merged = timeline.before(
        union_by_name([events, header_versions, fallback_headers]),
        nearest={"as_of": "_header"},
    )
    return merged.filter("_header IS NULL").drop("_header")


def cdc_header_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each order line insert and update to the order header as of its log position."""
    source = SourceFolder(spark, source_dir)
    header_columns = ("customer_id", "employee_id", "order_date", "freight")
    timeline = Timeline.of(
        union_by_name(
            source.table(log.table, "order_id", VISIBLE_STEP_EXPR) for log in FACT_LOGS
        ),
        "order_id",
    )
    lines = deduplicate_changes(LINE_LOG.read(source).filter(UPSERT_FILTER)).selectExpr(
        "*", APPLY_STEP_EXPRS[LINE_LOG]
    )
    headers = clean_changes(HEADER_LOG.read(source, *header_columns))
    return with_header_as_of(
        lines, headers, f"struct({', '.join([*CHANGE_KEY, *header_columns])})", timeline
    ).selectExpr(
        *CHANGE_KEY,
        *LINE_LOG.key,
        """CASE WHEN as_of IS NULL THEN 'none'
                WHEN concat(as_of.start_lsn, as_of.seq_val) <= concat(start_lsn, seq_val) THEN 'as_of'
                ELSE 'latest' END AS header_match""",
        "as_of.start_lsn AS header_lsn",
        "as_of.seq_val AS header_seq_val",
        "as_of.operation AS header_operation",
        *(f"as_of.{name}" for name in header_columns),
    )


def cdc_pending_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return header and line changes not yet applied to the fact table, numbered globally and per order."""
    source = SourceFolder(spark, source_dir)
    applied_positions = require_apply_positions(
        standing(source.table("cdc_checkpoints"), APPLY)
    )
    pending_changes = materialize(
        union_by_name(
            log.tagged(
                clean_changes(
                    log.read(source).filter(above(applied_positions[log.source_table]))
                )
            ).selectExpr("source_table", *CHANGE_KEY, *log.key, APPLY_STEP_EXPRS[log])
            for log in FACT_LOGS
        )
    )
    numbered_changes = with_row_number(pending_changes, "step", "sequence_number")
    with_prior_count = Timeline.of(pending_changes, "order_id").before(
        numbered_changes, total={"earlier": "1"}
    )
    return with_prior_count.selectExpr(
        "source_table",
        *CHANGE_KEY,
        *LINE_LOG.key,
        "sequence_number",
        "earlier + 1 AS order_step",
    )
