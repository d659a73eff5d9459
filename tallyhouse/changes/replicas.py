"""Keep replicas of the source tables current between nightly loads by merging in their CDC logs.

Each replica row stores the key of its latest change, and deleted rows are kept as tombstones. This makes merges
idempotent and order-independent: a replayed or late-arriving change cannot overwrite a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.changes.logs import (
    CHANGE_KEY,
    CUSTOMER_LOG,
    DELETE,
    HEADER_LOG,
    LINE_LOG,
    CdcLog,
    clean_changes,
)
from tallyhouse.operators.rows import get_latest_records, union_by_name
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.source import SourceFolder
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table, retried_on_conflict

_CHANGE_KEY_STRUCT = f"struct({', '.join(CHANGE_KEY)})"
_NOT_DELETED_FILTER = f"NOT operation <=> {DELETE}"


def get_latest_changes(
    landed: DataFrame, log: CdcLog, columns: Sequence[str]
) -> DataFrame:
    """Return the latest change for each primary key in the log."""
    return get_latest_records(
        clean_changes(landed.selectExpr(*columns, *CHANGE_KEY, "processed_at")),
        log.key,
        *CHANGE_KEY,
    ).drop("processed_at")


def _overlay_changes(
    snapshot: DataFrame, latest_changes: DataFrame, log: CdcLog
) -> DataFrame:
    return union_by_name(
        [latest_changes, snapshot.join(latest_changes, list(log.key), "anti")]
    )


def apply_changes_to_snapshot(
    snapshot: DataFrame, log: CdcLog, landed: DataFrame
) -> DataFrame:
    """Return the snapshot with the landed changes applied, without persisting anything."""
    return (
        _overlay_changes(
            snapshot, get_latest_changes(landed, log, snapshot.columns), log
        )
        .filter(_NOT_DELETED_FILTER)
        .drop(*CHANGE_KEY)
    )


@retried_on_conflict
@scratch_scope()
def merge_log(
    replica: Table, snapshot: DataFrame, log: CdcLog, landed: DataFrame
) -> DataFrame:
    """Merge landed changes into the replica and return its non-deleted rows with their latest change key, if any.

    `snapshot` initializes the replica and is read only on the first merge.
    """
    join_keys = list(log.key)
    latest_changes = get_latest_changes(landed, log, log.columns)
    manifest = replica.manifest()
    if manifest.exists:
        applied_changes = (
            replica.read(manifest)
            .filter("start_lsn IS NOT NULL")
            .selectExpr(*join_keys, f"{_CHANGE_KEY_STRUCT} AS stored")
        )
        joined = latest_changes.join(applied_changes, join_keys, "left")
        newer_changes = materialize(
            joined.filter(f"stored IS NULL OR {_CHANGE_KEY_STRUCT} > stored").drop(
                "stored"
            )
        )
        if not newer_changes.isEmpty():
            replica.draft_merge(
                newer_changes, newer_changes.select(*join_keys), onto=manifest
            ).publish()
    else:
        replica.draft_append(
            _overlay_changes(snapshot, materialize(latest_changes), log), onto=manifest
        ).publish()
    return replica.read().filter(_NOT_DELETED_FILTER)


def merge_order_headers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge all CDC changes into the order headers replica and return its current rows."""
    source = SourceFolder(spark, source_dir)
    replica = Store.at(spark, target_dir).replica("order_headers")
    merged = merge_log(
        replica,
        source.table("order_headers"),
        HEADER_LOG,
        source.table(HEADER_LOG.table),
    )
    return merged.selectExpr(*HEADER_LOG.columns)


def merge_order_details(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge all CDC changes into the order lines replica and return its current rows."""
    source = SourceFolder(spark, source_dir)
    replica = Store.at(spark, target_dir).replica("order_details")
    merged = merge_log(
        replica, source.table("order_details"), LINE_LOG, source.table(LINE_LOG.table)
    )
    return merged.selectExpr(*LINE_LOG.columns)


def merge_customers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge all CDC changes into the customers replica and return its current rows with their last LSN.

    The replica is initialized from the latest customer extract.
    """
    source = SourceFolder(spark, source_dir)
    replica = Store.at(spark, target_dir).replica("customers")
    snapshot = source.newest_extract("customer").drop("extracted_at")
    merged = merge_log(
        replica, snapshot, CUSTOMER_LOG, source.table(CUSTOMER_LOG.table)
    )
    return merged.selectExpr(*CUSTOMER_LOG.columns, "start_lsn AS last_lsn")
