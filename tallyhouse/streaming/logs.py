"""Ingest and clean the CDC logs as their files arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.changes.logs import (
    ALL_LOGS,
    CHANGE_KEY,
    EFFECTIVE_CHANGE_FILTER,
    LINE_LOG,
    CdcLog,
)
from tallyhouse.functions.dates import floor_to_half_hour, utc_now, timestamp
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.source import SourceFolder
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import PendingWrite, Table
from tallyhouse.streaming.batches import Batch, Ledger, await_streams, start_stream


def read_arrival_counts(read_log: Callable[[str], DataFrame]) -> DataFrame:
    """Read all three logs with `read_log` and map each row to a count of one in its half-hour window."""
    df = union_by_name(
        log.tagged(read_log(log.table).select(*CHANGE_KEY, "processed_at"))
        for log in ALL_LOGS
    )
    return df.withColumn("window_start", floor_to_half_hour("processed_at")).selectExpr(
        "source_table",
        "window_start",
        "operation",
        "1L AS landed_rows",
        "start_lsn AS min_lsn",
        "start_lsn AS max_lsn",
    )


def _aggregate_counts(*counts: DataFrame) -> DataFrame:
    """Aggregate row counts and LSN ranges by source table, half-hour window and operation."""
    return (
        union_by_name(counts)
        .groupBy("source_table", "window_start", "operation")
        .agg(
            F.sum("landed_rows").alias("landed_rows"),
            F.min("min_lsn").alias("min_lsn"),
            F.max("max_lsn").alias("max_lsn"),
        )
    )


def _prepare_counts_update(counts_table: Table, batch_df: DataFrame) -> PendingWrite:
    """Prepare an upsert that adds new rows, however late, to their windows' counts. Only affected months are read."""
    batch_counts = materialize(_aggregate_counts(batch_df))
    snapshot = counts_table.manifest()
    windows = batch_counts.select("window_start")
    updated_counts = (
        _aggregate_counts(batch_counts, counts_table.fetch(windows, snapshot))
        if snapshot.exists
        else batch_counts
    )
    return counts_table.draft_merge(updated_counts, windows, onto=snapshot)


def start_raw_ingestion(
    source: SourceFolder, store: Store, log: CdcLog, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends every row of a log to its raw table."""
    raw_table = store.raw(log.table)

    def append_batch(batch: Batch) -> None:
        batch.publish_once(
            raw_table,
            lambda: raw_table.draft_append(
                batch.rows.withColumn("loaded_at", timestamp(utc_now()))
            ),
        )

    return start_stream(
        source.stream(log.table), store, f"landing_{log.table}", append_batch, every
    )


def clean_continuously(
    source: SourceFolder, store: Store, log: CdcLog, every: str | None = None
) -> DataFrame:
    """Keep a log's clean table up to date. Unlike checkpointed cleaning, this never drops late-arriving changes."""
    clean_table = store.clean(log.table)

    def merge_batch(batch: Batch) -> None:
        Ledger(clean_table, batch, CHANGE_KEY).publish()

    changes = source.stream(log.table).filter(EFFECTIVE_CHANGE_FILTER)
    await_streams(
        start_stream(changes, store, f"cleaning_{log.table}", merge_batch, every)
    )
    return clean_table.read_or_empty(source.table(log.table))


def stream_cdc_landing(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Ingest all three logs into raw tables, including duplicates, and return arrival counts per half-hour window."""
    source = SourceFolder(spark, source_dir)
    store = Store.at(spark, target_dir)
    counts_table = store.report("arrival_counts")

    def update_counts(batch: Batch) -> None:
        batch.publish_once(
            counts_table, lambda: _prepare_counts_update(counts_table, batch.rows)
        )

    counts_query = start_stream(
        read_arrival_counts(source.stream),
        store,
        "arrival_counts",
        update_counts,
        every,
    )
    await_streams(
        counts_query,
        *(start_raw_ingestion(source, store, log, every) for log in ALL_LOGS),
    )
    return counts_table.read_or_empty(
        _aggregate_counts(read_arrival_counts(source.table))
    )


def stream_cdc_clean(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Clean the order line log as it arrives and return the deduplicated changes."""
    source = SourceFolder(spark, source_dir)
    store = Store.at(spark, target_dir)
    return clean_continuously(source, store, LINE_LOG, every).drop("processed_at")
