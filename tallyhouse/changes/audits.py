"""CDC log audits for lost changes, late-arriving changes and late-arriving customers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from tallyhouse.changes.logs import (
    AFTER_UPDATE,
    ALL_LOGS,
    BEFORE_UPDATE,
    CHANGE_KEY,
    CUSTOMER_LOG,
    DELETE,
    EFFECTIVE_CHANGE_FILTER,
    FACT_LOGS,
    HEADER_LOG,
    INSERT,
    LINE_LOG,
    STEP_EXPR,
    UPSERT_FILTER,
    CdcLog,
    deduplicate_changes,
    read_change_arrivals,
)
from tallyhouse.functions.dates import floor_to_half_hour
from tallyhouse.functions.text import strip_whitespace
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_by_name
from tallyhouse.operators.timeline import Timeline
from tallyhouse.session import run_concurrently
from tallyhouse.sources.source import Source, SourceFolder

_VIOLATION_EXPR = f"""
    CASE WHEN previous.operation = {DELETE} AND operation <> {INSERT} THEN 'change_of_deleted'
         WHEN previous.operation IN ({INSERT}, {AFTER_UPDATE}) THEN
             CASE WHEN operation = {INSERT} THEN 'insert_of_existing'
                  WHEN operation IN ({DELETE}, {BEFORE_UPDATE}) AND NOT image <=> previous.image THEN 'stale_image'
             END
    END"""


def chain_breaks(rows: DataFrame, log: CdcLog) -> DataFrame:
    """Return changes that are inconsistent with the previous change for the same key."""
    image_columns = ", ".join(name for name in log.columns if name not in log.key)
    changes = deduplicate_changes(rows).selectExpr(
        *CHANGE_KEY, *log.key, STEP_EXPR, f"struct({image_columns}) AS image"
    )
    timeline = Timeline.of(rows.selectExpr(*log.key, STEP_EXPR), *log.key)
    with_previous = timeline.before(
        changes, nearest={"previous": "struct(start_lsn, operation, image)"}
    )
    flagged_changes = with_previous.selectExpr(
        *CHANGE_KEY,
        *log.key,
        f"{_VIOLATION_EXPR} AS problem",
        "previous.start_lsn AS previous_lsn",
    )
    return log.tagged(flagged_changes.filter("problem IS NOT NULL"))


def cdc_lost_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect lost changes from inconsistencies between consecutive row images of an order or order line."""
    source = SourceFolder(spark, source_dir)
    violations = run_concurrently(
        spark,
        *(partial(chain_breaks, source.table(log.table), log) for log in FACT_LOGS),
    )
    return union_by_name(violations).selectExpr(
        "source_table", *CHANGE_KEY, *LINE_LOG.key, "problem", "previous_lsn"
    )


def cdc_late_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List changes that the half-hourly clean stage drops because a later log position arrived first."""
    return find_late_changes(SourceFolder(spark, source_dir))


def find_late_changes(source: Source, logs: Iterable[CdcLog] = ALL_LOGS) -> DataFrame:
    """Return changes that first arrived at or below the high-water mark of earlier half-hour batches."""
    arrivals = read_change_arrivals(source, logs).filter(EFFECTIVE_CHANGE_FILTER)
    changes = arrivals.groupBy("source_table", *CHANGE_KEY).agg(
        F.min("processed_at").alias("first_landed_at")
    )

    # Later duplicates cannot raise a running maximum, so the arrivals need no deduplication. The window
    # processes only one row per half-hour batch.
    batches = arrivals.groupBy(
        "source_table", floor_to_half_hour("processed_at").alias("batch")
    )
    preceding_window = (
        Window.partitionBy("source_table")
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    checkpoints = batches.agg(
        expr("max(struct(start_lsn, seq_val)) AS reached")
    ).select(
        "source_table",
        "batch",
        F.max("reached").over(preceding_window).alias("checkpoint"),
    )
    with_checkpoint = lookup(
        changes.withColumn("batch", floor_to_half_hour("first_landed_at")),
        checkpoints,
        "source_table",
        "batch",
    )
    return with_checkpoint.filter(
        "struct(start_lsn, seq_val) <= checkpoint"
    ).selectExpr(
        *changes.columns,
        "checkpoint.start_lsn AS checkpoint_lsn",
        "checkpoint.seq_val AS checkpoint_seq_val",
    )


def late_arriving_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """List customers referenced by CDC orders but absent from all extracts, and whether they were inserted in time."""
    source = SourceFolder(spark, source_dir)

    def clean_customer_ids(rows: DataFrame) -> DataFrame:
        return rows.withColumn("customer_id", strip_whitespace("customer_id")).filter(
            "customer_id <> ''"
        )

    orders = clean_customer_ids(
        deduplicate_changes(
            HEADER_LOG.read(source, "customer_id").filter(UPSERT_FILTER)
        )
    )
    referenced_customers = orders.groupBy("customer_id").agg(
        count_distinct("order_id").alias("order_count"),
        F.min("start_lsn").alias("first_order_lsn"),
    )
    inserts = clean_customer_ids(
        deduplicate_changes(CUSTOMER_LOG.read(source).filter(f"operation = {INSERT}"))
    )
    first_inserts = inserts.groupBy("customer_id").agg(
        F.min("start_lsn").alias("entered_lsn")
    )
    extracted_customers = clean_customer_ids(
        source.table("customer_extracts", "customer_id")
    )
    return (
        referenced_customers.join(extracted_customers, "customer_id", "anti")
        .join(first_inserts, "customer_id", "left")
        .selectExpr(
            "*",
            """CASE WHEN entered_lsn IS NULL THEN 'missing'
                WHEN entered_lsn > first_order_lsn THEN 'late'
                ELSE 'in_time' END AS status""",
        )
    )
