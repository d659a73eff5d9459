"""Merge nightly extracts into the stored SCD type 2 dimensions.

Surrogate keys are durable: each identifies a member across all its versions. Join facts to `is_current = 1`.
Members deleted from the source stay current, because historical sales still reference them.
"""

from __future__ import annotations

import logging
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, greatest

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.dates import timestamp
from tallyhouse.operators.history import compute_load_statistics, versions
from tallyhouse.operators.key_maps import KeyMap
from tallyhouse.operators.numbering import with_surrogate_key
from tallyhouse.operators.rows import to_select_exprs, union_by_name
from tallyhouse.session import Job, run_concurrently
from tallyhouse.sources.layout import spans_few_ranges
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.source import Source, SourceFolder
from tallyhouse.sources.store import Store
from tallyhouse.warehouse.geography import MATCH_COUNTS, with_matching_geography_key
from tallyhouse.warehouse.members import DIMENSIONS, Dimension

logger = logging.getLogger(__name__)


def current_members(store: Store, name: str) -> DataFrame:
    return store.warehouse(f"dim_{name}").read().filter("is_current = 1")


@scratch_scope()
def merge_dimension(
    source: Source, store: Store, name: str, *, after: Job = lambda: None
) -> list[dict]:
    """Merge all pending extracts into the stored dimension and return the statistics for each load.

    A nightly run normally merges one extract; an initial or catch-up run merges several. The latest extract
    is always compared, so a rerun reports it as unchanged. Closed and new versions are published atomically,
    and only the current-version partitions in which a version is closed are rewritten. An extract that
    arrives after a later one has been merged fails the load with an error identifying it.

    `after` loads the parent dimensions. It runs concurrently with the comparison, which does not depend on
    them, and must succeed before any version is written.
    """
    dimension = DIMENSIONS[name]
    table = store.warehouse(dimension.table)
    manifest = table.manifest()
    merged_times = manifest.notes.get("nights", [])
    get_extract_times = cache(lambda: sorted(map(str, dimension.nights(source))))
    if manifest.exists:
        pending_df = _get_pending_loads(
            source, dimension, merged_times, get_extract_times()
        )
        compared_df = dimension.compare(
            pending_df, table.read(manifest).filter("is_current = 1")
        )
    else:
        compared_df = dimension.compare(dimension.loads(source)).selectExpr(
            f"bigint(NULL) AS {dimension.key}", "*"
        )
    affected_df = compared_df.filter("outcome <> 'stored' OR is_current = 0")
    compared_df, *_ = run_concurrently(
        source.spark,
        partial(materialize, affected_df, dense=True),
        after,
        get_extract_times,
    )

    last_key = manifest.notes.get("last_key", 0)
    statistics, new_versions_df = run_concurrently(
        source.spark,
        lambda: [
            load.asDict()
            for load in sorted(compute_load_statistics(compared_df).collect())
        ],
        lambda: _with_derived_columns(
            _build_new_versions(compared_df, dimension, last_key), name, store
        ),
    )
    for load in statistics:
        logger.info("warehouse %s: %s", dimension.table, load)
    metadata = {
        "report": manifest.notes.get("report", {}) | {"loads": statistics},
        "nights": sorted({*merged_times, *get_extract_times()}),
    }
    if manifest.exists and not any(load["inserted_rows"] for load in statistics):
        if metadata["nights"] != merged_times:
            table.note(onto=manifest, **metadata)
        return statistics

    last_key += sum(load["new_rows"] for load in statistics)
    if manifest.exists:
        closed_df = compared_df.filter("outcome = 'stored'").drop("outcome")
        expired_keys_df = closed_df.selectExpr(dimension.key, "1Y AS is_current")
        draft = table.draft_merge(
            union_by_name([new_versions_df, closed_df]), expired_keys_df, onto=manifest
        )
    else:
        # Immutable members come straight from surrogate key assignment, so they are already clustered by key.
        draft = table.draft_append(
            new_versions_df,
            onto=manifest,
            clustered=not dimension.tracked or spans_few_ranges(last_key),
        )
    if name == "customer":
        metadata["report"] |= _geography_matches(draft.outcome())
    draft.publish(last_key=last_key, **metadata)
    table.compact()
    return statistics


def _get_pending_loads(
    source: Source,
    dimension: Dimension,
    merged_times: list[str],
    extract_times: list[str],
) -> DataFrame:
    """Return the loads for extracts not yet merged, or the last merged load if none are pending."""
    if not merged_times:
        return dimension.loads(source)
    pending_times = sorted(set(extract_times) - set(merged_times))
    loads_df = dimension.loads(
        source.nights_from(pending_times[0] if pending_times else merged_times[-1])
    )
    late_times = [
        extract_time
        for extract_time in pending_times
        if extract_time < merged_times[-1]
    ]
    if not late_times:
        return loads_df
    if dimension.tracked:
        raise DataQualityError(
            f"{dimension.table} is loaded through {merged_times[-1]}, so the extracts of {', '.join(late_times)} come too late"
            " for its history; take them out of the source, or load a new store"
        )
    # Immutable members have no history to invalidate, so late arrivals are added as of the last merged extract.
    return loads_df.withColumn(
        "extracted_at", greatest("extracted_at", timestamp(merged_times[-1]))
    ).distinct()


def _build_new_versions(
    compared_df: DataFrame, dimension: Dimension, last_key: int
) -> DataFrame:
    """Build the versions to insert, assigning new members surrogate keys after `last_key`."""
    versions_df = versions(compared_df.filter("outcome <> 'stored'"))
    if dimension.tracked:
        new_members_df = compared_df.filter("outcome = 'new'").select(
            *dimension.identity
        )
        new_keys_df = with_surrogate_key(
            new_members_df, dimension.identity, "new_key", after=last_key
        )
        versions_df = KeyMap(
            materialize(new_keys_df.select(*dimension.identity, "new_key"))
        ).added_to(versions_df)
    else:
        # Without tracked attributes, every new version belongs to a new member.
        versions_df = with_surrogate_key(
            versions_df, dimension.identity, "new_key", after=last_key
        )
    return versions_df.withColumn(
        dimension.key, coalesce(dimension.key, "new_key")
    ).drop("new_key")


def _with_derived_columns(versions_df: DataFrame, name: str, store: Store) -> DataFrame:
    """Add the columns derived once per new version. They are excluded from change detection."""
    if name == "geography":
        hashed_df = versions_df.withColumn(
            "geography_alternate_key", expr("sha2(CAST(geography_key AS string), 256)")
        )
        return _move_columns_first(
            hashed_df, "geography_key", "geography_alternate_key"
        )
    if name == "customer":
        enriched_df = with_matching_geography_key(
            versions_df.drop("geography_key"), current_members(store, "geography")
        )
        return _move_columns_first(
            enriched_df, "customer_key", "customer_id", "geography_key"
        )
    return versions_df


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(
        *columns, *(name for name in df.columns if name not in columns)
    )


def _geography_matches(customers_df: DataFrame) -> dict:
    match_counts = (
        customers_df.filter("is_current = 1")
        .selectExpr(*to_select_exprs(MATCH_COUNTS))
        .first()
        .asDict()
    )
    logger.info("warehouse dim_customer: %s", match_counts)
    return match_counts


def _merge_dimension(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None,
    name: str,
    *parents: str,
) -> DataFrame:
    source = SourceFolder(spark, source_dir)
    store = Store.at(spark, target_dir)
    parent_loads = [
        partial(merge_dimension, source, store, parent) for parent in parents
    ]
    merge_dimension(
        source, store, name, after=lambda: run_concurrently(spark, *parent_loads)
    )
    return store.warehouse(f"dim_{name}").read()


def scd2_dim_geography(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Insert new addresses into the warehouse. Addresses are immutable, so each keeps its key and version 1."""
    return _merge_dimension(spark, source_dir, target_dir, "geography")


def scd2_dim_customer(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update customer history after loading the parent geography dimension. Text is normalized before comparison."""
    return _merge_dimension(spark, source_dir, target_dir, "customer", "geography")


def scd2_dim_category(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update the history of category names and descriptions."""
    return _merge_dimension(spark, source_dir, target_dir, "category")


def scd2_dim_product(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update product history. Price and stock changes also create new versions."""
    return _merge_dimension(spark, source_dir, target_dir, "product")


def scd2_dim_supplier(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update supplier history."""
    return _merge_dimension(spark, source_dir, target_dir, "supplier")


def scd2_dim_employee(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update employee history. Change detection ignores time of day and treats null and empty strings as equal."""
    return _merge_dimension(spark, source_dir, target_dir, "employee")
