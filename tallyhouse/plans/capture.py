"""Snapshot the live source tables as a nightly extract, for sources that do not deliver their own."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.databases.extract import open_source
from tallyhouse.errors import DataQualityError
from tallyhouse.functions.dates import utc_now, timestamp
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.nightly import load_warehouse_dimensions
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import ENTITIES, LIVE_TABLES, get_schema
from tallyhouse.sources.source import Source, SourceView
from tallyhouse.sources.store import Store
from tallyhouse.warehouse.dimensions import current_members
from tallyhouse.warehouse.members import DIMENSIONS

logger = logging.getLogger(__name__)

_ENTITY_BY_TABLE = {f"{entity}_extracts": entity for entity in ENTITIES}


@dataclass(frozen=True)
class CapturedExtractSource(SourceView):
    """A view that unions a source's own extracts, if any, with the captured ones. Usable by any nightly job."""

    captured: DataFrame

    def scan(self, name: str) -> DataFrame:
        if name not in _ENTITY_BY_TABLE:
            return self.whole.scan(name)
        captured_df = self.captured.filter(
            col("entity") == _ENTITY_BY_TABLE[name]
        ).select(*get_schema(name))
        return (
            union_by_name([self.whole.scan(name), captured_df])
            if self.whole.has(name)
            else captured_df
        )

    def has(self, name: str) -> bool:
        return name in _ENTITY_BY_TABLE or self.whole.has(name)

    def verify(self, name: str) -> None:
        if name not in _ENTITY_BY_TABLE or self.whole.has(name):
            self.whole.verify(name)


def capture_nightly_extract(
    live_source: Source, history_source: Source, store: Store, extracted_at: datetime
) -> CapturedExtractSource:
    """Snapshot the five live tables, stamped with `extracted_at`, and return them with the `history_source` extracts.

    All five are written to one table, so the capture is atomic. An extract that is already stored is not recaptured.
    """
    table = store.raw("captured_extracts")
    manifest = table.manifest()
    captured_times = manifest.notes.get("nights", [])
    if str(extracted_at) not in captured_times:
        entities = [
            entity
            for name, entity in _ENTITY_BY_TABLE.items()
            if history_source.has(name)
        ]
        delivered_times = run_concurrently(
            store.spark,
            *(partial(history_source.nights, entity) for entity in entities),
        )
        latest_time = max(
            [*captured_times, *map(str, set().union(*delivered_times))], default=""
        )
        if str(extracted_at) <= latest_time:
            raise DataQualityError(
                f"the extract of {extracted_at} would not be later than that of {latest_time}"
            )
        run_concurrently(
            store.spark,
            *(partial(live_source.verify, name) for name in LIVE_TABLES.values()),
        )
        snapshot_df = union_by_name(
            live_source.table(name).withColumn("entity", lit(entity))
            for entity, name in LIVE_TABLES.items()
        )
        draft = table.draft_append(
            snapshot_df.withColumn("extracted_at", timestamp(extracted_at)),
            onto=manifest,
        )
        draft.publish(nights=[*captured_times, str(extracted_at)])
        logger.info(
            "captured %d rows as the extract of %s", draft.row_count, extracted_at
        )
    return CapturedExtractSource(history_source, table.read())


def load_nightly_extract(
    live_source: Source, history_source: Source, store: Store, extracted_at: datetime
) -> DataFrame:
    """Capture an extract and merge it into the dimensions. Return each extracted member's outcome and current version."""
    source = capture_nightly_extract(live_source, history_source, store, extracted_at)
    load_warehouse_dimensions(source, store, list(DIMENSIONS))

    def get_merge_outcomes(name: str) -> DataFrame:
        extract_df = (
            DIMENSIONS[name]
            .loads(source)
            .filter(col("extracted_at") == timestamp(extracted_at))
        )
        return (
            extract_df.select(f"{name}_id", "extracted_at")
            .join(current_members(store, name), f"{name}_id")
            .selectExpr(
                f"'{name}' AS dimension",
                f"string({name}_id) AS member_id",
                "extracted_at",
                "if(start_date = extracted_at, if(version = 1, 'new', 'changed'), 'unchanged') AS outcome",
                "version",
                "start_date",
            )
        )

    return union_by_name(map(get_merge_outcomes, ENTITIES))


def live_source_capture(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    extracted_at: str | None = None,
) -> DataFrame:
    """Capture the live entity tables as a nightly extract, merge it, and return each member's merge outcome."""
    source = open_source(spark, source_dir)
    extract_time = datetime.fromisoformat(extracted_at) if extracted_at else utc_now()
    return load_nightly_extract(
        source, source, Store.at(spark, target_dir), extract_time
    )
