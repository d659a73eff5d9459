"""Definitions of the three CDC logs, with shared constants and helpers for the CDC pipeline.

A row's *position* is (start_lsn, seq_val), ordered globally across all logs. Its operation is 1 for a delete,
2 for an insert, 3 for an update's before-image and 4 for its after-image. A *change* is identified by position
and operation. Changes may arrive more than once and out of order; deduplication keeps the latest arrival.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tallyhouse.operators.joins import split_by_bitmap
from tallyhouse.operators.rows import get_latest_records, union_by_name
from tallyhouse.sources.schemas import CUSTOMER, ORDER_HEADER, ORDER_LINE
from tallyhouse.sources.source import Source

DELETE = 1
INSERT = 2
BEFORE_UPDATE = 3
AFTER_UPDATE = 4

POSITION_COLUMNS = ("start_lsn", "seq_val")
CHANGE_KEY = (*POSITION_COLUMNS, "operation")

UPSERT_FILTER = f"operation IN ({INSERT}, {AFTER_UPDATE})"
EFFECTIVE_CHANGE_FILTER = f"operation <> {BEFORE_UPDATE}"
STEP_EXPR = "concat(start_lsn, seq_val, operation) AS step"


@dataclass(frozen=True)
class CdcLog:
    """A CDC log `table` that records changes to `source_table`, which has the given `columns` and primary `key`."""

    source_table: str
    table: str
    key: tuple[str, ...]
    columns: tuple[str, ...]

    def read(self, source: Source, *columns: str) -> DataFrame:
        """Read the log, selecting the change key, primary key, given columns and arrival time."""
        return source.table(
            self.table, *CHANGE_KEY, *self.key, *columns, "processed_at"
        )

    def tagged(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(f"'{self.source_table}' AS source_table", "*")


HEADER_LOG = CdcLog("Orders", "cdc_orders", ("order_id",), tuple(ORDER_HEADER))
LINE_LOG = CdcLog(
    "Order Details", "cdc_order_details", ("order_id", "product_id"), tuple(ORDER_LINE)
)
CUSTOMER_LOG = CdcLog("Customers", "cdc_customers", ("customer_id",), tuple(CUSTOMER))

FACT_LOGS = (HEADER_LOG, LINE_LOG)
ALL_LOGS = (*FACT_LOGS, CUSTOMER_LOG)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate by change key, keeping the latest arrival."""
    return get_latest_records(changes, CHANGE_KEY, "processed_at")


def deduplicate_wide_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate wide rows like `deduplicate_changes`, but shuffle only potential duplicates.

    A row with a unique change key hash has no duplicates. Checking this takes several scans, so input that is
    not file-backed, and could change between scans, falls back to full deduplication.
    """
    if not changes.inputFiles():
        return deduplicate_changes(changes)
    hashed = changes.withColumn("_change", xxhash64(*CHANGE_KEY))
    duplicate_candidates, unique_changes = split_by_bitmap(
        hashed, hashed.groupBy("_change").count().filter("count > 1"), "_change"
    )
    return unique_changes.drop("_change").unionByName(
        deduplicate_changes(duplicate_candidates.drop("_change"))
    )


def clean_changes(changes: DataFrame) -> DataFrame:
    """Drop before-images, which do not modify the source, and deduplicate the remaining changes."""
    return deduplicate_changes(changes.filter(EFFECTIVE_CHANGE_FILTER))


def read_change_arrivals(
    source: Source, logs: Iterable[CdcLog] = ALL_LOGS
) -> DataFrame:
    """Read the source table name, change key and arrival time of every row in the logs."""
    return union_by_name(
        log.tagged(source.table(log.table, *CHANGE_KEY, "processed_at")) for log in logs
    )
