"""The warehouse sales fact table.

The table is append-only between nightly loads. A load publishes a baseline with version 1 of every order line;
CDC changes append higher versions, and a delete appends a tombstone. A line's highest version is its current state.
The baseline and CDC versions are stored in separate partitions, both range-partitioned by order.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.dates import utc_now, timestamp
from tallyhouse.functions.positions import LogPosition, above
from tallyhouse.operators.joins import lookup, unmatched, unmatched_in_place
from tallyhouse.operators.key_maps import KeyMap
from tallyhouse.operators.rows import (
    get_latest_records,
    to_select_exprs,
    observe_metrics,
)
from tallyhouse.quality.profile import (
    ADDITIVE_TOTALS,
    build_validated_profile,
    require_same_totals,
)
from tallyhouse.session import run_concurrently, with_settings
from tallyhouse.sources.layout import BASELINE, UNSORTED_WRITE_SETTINGS, VERSIONS
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Manifest, Table
from tallyhouse.staging.fact import (
    DIMENSION_KEYS,
    FACT_DIMENSIONS,
    LINE_KEY,
    LINE_COLUMNS,
)
from tallyhouse.warehouse.dimensions import current_members
from tallyhouse.warehouse.members import DIMENSIONS

logger = logging.getLogger(__name__)

VERSION_COLUMNS = (
    "cdc_operation",
    "cdc_version",
    "is_deleted",
    "cdc_processed_at",
    "start_lsn",
    "seq_val",
    "source_table",
)
FACT_COLUMNS = ("sales_key", *LINE_COLUMNS, *VERSION_COLUMNS, *DIMENSION_KEYS)

HAS_ORDER_DATE = "order_date_key IS NOT NULL"

HEADER_DIMENSIONS = ("customer", "employee", "geography")

# Up to this many versions, Spark broadcasts their keys automatically.
FEW_VERSIONS_THRESHOLD = 50_000


@dataclass(frozen=True)
class FactSnapshot:
    """A point-in-time snapshot of the fact table, unaffected by later writes."""

    table: Table
    state: Manifest

    @classmethod
    def of(cls, store: Store) -> FactSnapshot:
        table = store.warehouse("fact_sales")
        return cls(table, table.manifest())

    @property
    def has_versions(self) -> bool:
        return any(name.startswith(VERSIONS) for name in self.state.partitions)

    def rows(self) -> DataFrame:
        return self.table.read(self.state)

    def versions(self) -> DataFrame:
        """Return the rows appended by CDC changes."""
        return self.table.read(self.state.only(lambda name: name.startswith(VERSIONS)))

    def without_versions(self) -> FactSnapshot:
        return FactSnapshot(
            self.table, self.state.only(lambda name: name.startswith(BASELINE))
        )

    def around(self, orders_df: DataFrame) -> FactSnapshot:
        """Prune the snapshot to the partitions that cover the given orders."""
        partitions = self.table.partitions_for(
            orders_df.selectExpr("order_id", "explode(array(NULL, '')) AS source_table")
        )
        return FactSnapshot(
            self.table, self.state.only(lambda name: name in partitions)
        )

    @cached_property
    def _has_many_versions(self) -> bool:
        return self.has_versions and self.versions().count() > FEW_VERSIONS_THRESHOLD

    def _without(
        self, df: DataFrame, keys: DataFrame, *, wide: bool = False
    ) -> DataFrame:
        """Anti-join `df` against version keys. Rows whose order is absent from `keys` are not shuffled."""
        if not self._has_many_versions:
            return df.join(keys, keys.columns, "anti")
        return (unmatched_in_place if wide else unmatched)(df, keys, "order_id")

    def latest_versions(self, *, wide: bool = False) -> DataFrame:
        """Return the latest version of each line, including tombstones.

        Version numbers are consecutive, so the latest is the one without a successor. Finding it with an anti-join
        avoids ranking and key skew. Partitions without CDC versions skip the join. For the rest, the planner sees
        the actual size of the versions and broadcasts their keys when they are small enough.

        Set `wide` when reading most columns. It avoids shuffling full rows at the cost of a second scan of the keys.
        """
        partitions = self.state.partitions
        changed_partitions = {
            name
            for name in partitions
            if name.replace(BASELINE, VERSIONS) in partitions
        }
        superseded_df = (
            self.versions()
            .filter("cdc_version > 1")
            .selectExpr(*LINE_KEY, "cdc_version - 1 AS cdc_version")
        )
        changed_df = self.table.read(
            self.state.only(lambda name: name in changed_partitions)
        )
        unchanged_df = self.table.read(
            self.state.only(lambda name: name not in changed_partitions)
        )
        return unchanged_df.unionByName(
            self._without(changed_df, superseded_df, wide=wide)
        )

    def live_lines(self, *, wide: bool = False) -> DataFrame:
        """Return the latest version of each line, excluding deleted lines."""
        return self.latest_versions(wide=wide).filter("is_deleted = 0")

    def live_lines_at(self, position: LogPosition | None) -> DataFrame:
        """Return the non-deleted lines as of a log position (inclusive), or the baseline if `position` is None."""
        baseline_df = self.without_versions().rows()
        if position is None:
            return baseline_df
        applied_df = self.versions().filter(~above(position))
        unchanged_df = self._without(baseline_df, applied_df.select(*LINE_KEY))
        return (
            get_latest_records(applied_df, LINE_KEY, "cdc_version")
            .filter("is_deleted = 0")
            .unionByName(unchanged_df)
        )


def as_baseline(lines: DataFrame) -> DataFrame:
    """Add the CDC metadata for baseline rows: version 1 inserts with no log position."""
    baseline_df = lines.withColumn("cdc_processed_at", timestamp(utc_now())).selectExpr(
        "*",
        "'I' AS cdc_operation",
        "1L AS cdc_version",
        "0Y AS is_deleted",
        *(
            f"string(NULL) AS {name}"
            for name in ("start_lsn", "seq_val", "source_table")
        ),
    )
    return baseline_df.selectExpr(*FACT_COLUMNS)


def _build_durable_key_map(store: Store, name: str) -> KeyMap:
    """Map each dimension member's staging key to its durable warehouse key."""
    dimension = DIMENSIONS[name]
    staged_df = dimension.identified(
        store.staging(dimension.table).read().select(dimension.key, *dimension.identity)
    )
    durable_df = current_members(store, name).selectExpr(
        *dimension.identity, f"{dimension.key} AS lasting_{name}_key"
    )
    return KeyMap(
        materialize(
            lookup(staged_df, durable_df, *dimension.identity).drop(*dimension.identity)
        )
    )


def with_durable_keys(lines: DataFrame, key_maps: Mapping[str, KeyMap]) -> DataFrame:
    """Replace the staging dimension keys in `lines` with durable warehouse keys.

    Header key maps that are too large to broadcast are applied to the distinct key combinations first, so the
    lines need only one join for all of them.
    """
    large_key_maps = {
        f"{name}_key": key_maps[name]
        for name in HEADER_DIMENSIONS
        if not key_maps[name].is_broadcast
    }
    if large_key_maps:
        combinations_df = lines.select(*large_key_maps).distinct()
        for key_map in large_key_maps.values():
            combinations_df = key_map.added_to(combinations_df)
        lines = lookup(lines, materialize(combinations_df), *large_key_maps)
    for name, key_map in key_maps.items():
        if f"{name}_key" not in large_key_maps:
            lines = key_map.added_to(lines)
    return lines.drop(*DIMENSION_KEYS).withColumnsRenamed(
        {f"lasting_{key}": key for key in DIMENSION_KEYS}
    )


@scratch_scope()
def publish_baseline(store: Store, *, strict: bool = False) -> dict:
    """Overwrite the warehouse fact, including versions and tombstones, with the staging fact and return a report.

    Staging keys are replaced with durable warehouse keys. Lines without an order date are quarantined; in
    `strict` mode they also fail the load. The written rows are reconciled with staging before they are
    published, so a failed load leaves the existing fact table in place.
    """
    store = replace(store, spark=with_settings(store.spark, UNSORTED_WRITE_SETTINGS))
    staging_table = store.staging("fact_sales")
    manifest = staging_table.manifest()
    staged_df = staging_table.read(manifest)
    quarantine_df, quarantine_metrics = observe_metrics(
        staged_df.filter(f"NOT {HAS_ORDER_DATE}"), **ADDITIVE_TOTALS
    )
    expected_totals, _, *key_maps = run_concurrently(
        store.spark,
        lambda: staged_df.selectExpr(*to_select_exprs(ADDITIVE_TOTALS))
        .first()
        .asDict(),
        lambda: store.quarantine("warehouse_fact").replace(quarantine_df),
        *(partial(_build_durable_key_map, store, name) for name in FACT_DIMENSIONS),
    )
    if not expected_totals["row_count"]:
        raise DataQualityError(
            "the staging fact is empty, so the warehouse fact is left as it is"
        )
    if strict and quarantine_metrics.get["row_count"]:
        raise DataQualityError(
            f"{quarantine_metrics.get['row_count']} lines have no order date in the calendar"
        )

    lines = with_durable_keys(
        staged_df.filter(HAS_ORDER_DATE), dict(zip(FACT_DIMENSIONS, key_maps))
    )
    clustered = manifest.notes.get("clustered", False) and all(
        key_map.is_broadcast for key_map in key_maps
    )
    draft = store.warehouse("fact_sales").draft_replace(
        as_baseline(lines), clustered=clustered
    )
    report = build_validated_profile(draft.written())
    require_same_totals(expected_totals, report, quarantine_metrics.get)
    report["quarantined_lines"] = quarantine_metrics.get["row_count"]
    draft.publish(report=report, **manifest.notes.get("handover", {}))
    logger.info("warehouse fact_sales: %s", report)
    return report
