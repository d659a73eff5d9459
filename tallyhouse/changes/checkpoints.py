"""Per-log checkpoints for the CDC clean and apply stages.

Checkpoints are append-only. The most recently written row takes precedence even if an earlier row has a higher
position, so an operator can rewind a checkpoint by appending a row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    when,
)

from tallyhouse.changes.logs import (
    ALL_LOGS,
    EFFECTIVE_CHANGE_FILTER,
    FACT_LOGS,
    read_change_arrivals,
)
from tallyhouse.errors import MissingStateError
from tallyhouse.functions.dates import utc_now
from tallyhouse.functions.positions import LogPosition, above
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import (
    create_literal_df,
    get_latest_records,
    union_by_name,
)
from tallyhouse.sources.schemas import TABLES
from tallyhouse.sources.source import Source, SourceFolder
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table

CLEAN, APPLY = "clean", "apply"
STAGE_LOGS = {CLEAN: ALL_LOGS, APPLY: FACT_LOGS}

_POSITION_COLUMNS = ("last_processed_lsn", "last_processed_seq_val")


class CheckpointRecord(NamedTuple):
    """A checkpoint row. `written_at` distinguishes rows with the same position."""

    start_lsn: str
    seq_val: str
    written_at: str

    @property
    def position(self) -> LogPosition:
        return LogPosition(self.start_lsn, self.seq_val)


def get_current_checkpoints(
    checkpoints: DataFrame, stage: str
) -> dict[str, CheckpointRecord]:
    """Return a stage's latest checkpoint record per source table, omitting tables without one."""
    tables = [log.source_table for log in STAGE_LOGS[stage]]
    stage_checkpoints = checkpoints.filter(
        (col("stage") == stage) & col("source_table").isin(tables)
    )
    latest_checkpoints = get_latest_records(
        stage_checkpoints, ["source_table"], "last_processed_at", *_POSITION_COLUMNS
    )
    records = latest_checkpoints.selectExpr(
        "source_table", *_POSITION_COLUMNS, "string(last_processed_at)"
    )
    return {table: CheckpointRecord(*fields) for table, *fields in records.collect()}


def standing(checkpoints: DataFrame, stage: str) -> dict[str, LogPosition]:
    """Return a stage's current checkpoint position per source table, omitting tables without one."""
    return {
        table: record.position
        for table, record in get_current_checkpoints(checkpoints, stage).items()
    }


def require_apply_positions(positions: dict) -> dict:
    """Return `positions`, raising `MissingStateError` if any fact log has no apply checkpoint.

    The checkpoints are needed to determine which changes the fact table already contains.
    """
    missing_tables = [
        log.source_table for log in FACT_LOGS if log.source_table not in positions
    ]
    if missing_tables:
        raise MissingStateError(
            f"there is no apply checkpoint for {' and '.join(missing_tables)}"
        )
    return positions


@dataclass(frozen=True)
class CheckpointStore:
    """Combines the checkpoints provided by the source (`handed_over`) with those written to the store (`own`)."""

    store: Store
    handed_over: DataFrame

    @classmethod
    def of(cls, source: Source, store: Store) -> CheckpointStore:
        if source.has("cdc_checkpoints"):
            return cls(store, source.table("cdc_checkpoints"))
        return cls(store, create_literal_df(store.spark, [], TABLES["cdc_checkpoints"]))

    @property
    def own(self) -> Table:
        return self.store.state("cdc_checkpoints")

    def rows(self) -> DataFrame:
        return (
            union_by_name([self.handed_over, self.own.read()])
            if self.own.exists()
            else self.handed_over
        )

    def marks(self, stage: str) -> dict[str, CheckpointRecord]:
        return get_current_checkpoints(self.rows(), stage)

    def read(self, stage: str) -> dict[str, LogPosition]:
        return standing(self.rows(), stage)

    def advance(self, stage: str, positions: Mapping[str, LogPosition]) -> None:
        """Append checkpoint rows, timestamped after all existing rows even if the local clock is behind."""
        if positions:
            rows = [
                (stage, table, *position, utc_now())
                for table, position in positions.items()
            ]
            min_timestamp = (
                self.rows()
                .selectExpr("max(last_processed_at) + INTERVAL 1 MICROSECOND")
                .scalar()
            )
            new_checkpoints = create_literal_df(
                self.store.spark, rows, TABLES["cdc_checkpoints"]
            )
            adjusted_checkpoints = new_checkpoints.withColumn(
                "last_processed_at", greatest("last_processed_at", min_timestamp)
            )
            self.own.append(adjusted_checkpoints)


def compute_backlog(changes: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the current checkpoint, pending change and transaction counts, and next checkpoint per stage and log."""
    positions = {stage: standing(checkpoints, stage) for stage in STAGE_LOGS}
    stage_tables = [
        (stage, log.source_table) for stage, logs in STAGE_LOGS.items() for log in logs
    ]
    pending_stage_exprs = [
        when((col("source_table") == table) & above(positions[stage].get(table)), stage)
        for stage, table in stage_tables
    ]
    unique_changes = (
        changes.filter(EFFECTIVE_CHANGE_FILTER).drop("processed_at").distinct()
    )
    pending_changes = unique_changes.withColumn(
        "stage", explode(array(pending_stage_exprs))
    ).filter("stage IS NOT NULL")
    backlog = pending_changes.groupBy("stage", "source_table").agg(
        count("*").alias("pending_changes"),
        count_distinct("start_lsn").alias("pending_transactions"),
        expr("max(struct(start_lsn, seq_val)) AS last"),
    )
    current_checkpoints = create_literal_df(
        changes.sparkSession,
        [
            (stage, table, *positions[stage].get(table, (None, None)))
            for stage, table in stage_tables
        ],
        dict.fromkeys(
            ("stage", "source_table", "checkpoint_lsn", "checkpoint_seq_val"), "string"
        ),
    )
    return lookup(current_checkpoints, backlog, "stage", "source_table").selectExpr(
        *current_checkpoints.columns,
        "coalesce(pending_changes, 0) AS pending_changes",
        "coalesce(pending_transactions, 0) AS pending_transactions",
        "coalesce(last.start_lsn, checkpoint_lsn) AS next_lsn",
        "coalesce(last.seq_val, checkpoint_seq_val) AS next_seq_val",
    )


def cdc_checkpoint_backlog(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Report how far the clean and apply stages lag behind each CDC log."""
    source = SourceFolder(spark, source_dir)
    return compute_backlog(
        read_change_arrivals(source),
        CheckpointStore.of(source, Store.at(spark, target_dir)).rows(),
    )
