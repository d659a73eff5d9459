"""The nightly load, from the source tables through staging into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.changes.checkpoints import CheckpointStore
from tallyhouse.changes.progress import build_baseline_metadata
from tallyhouse.databases.extract import open_source
from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.rows import union_by_name
from tallyhouse.quality.profile import ADDITIVE_TOTALS
from tallyhouse.session import Job, run_concurrently
from tallyhouse.sources.schemas import ENTITIES
from tallyhouse.sources.source import Source
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table
from tallyhouse.staging.dimensions import reload_dimension
from tallyhouse.staging.fact import (
    DIMENSION_KEYS,
    FACT_DIMENSIONS,
    rebuild_staging_fact,
)
from tallyhouse.warehouse.dimensions import merge_dimension
from tallyhouse.warehouse.fact import publish_baseline

logger = logging.getLogger(__name__)

ALL_DIMENSIONS = ("date", "geography", *ENTITIES)
LAYERS = ("staging", "warehouse")
LAYER_TABLES = (*(f"dim_{name}" for name in ALL_DIMENSIONS), "fact_sales")
SOURCE_TABLES = (
    "order_headers",
    "order_details",
    *(f"{name}_extracts" for name in ENTITIES),
)

# A dimension is loaded after the dimensions it references.
DIMENSION_DEPENDENCIES = {
    "customer": ("geography",),
    "product": ("category", "supplier"),
}


def _is_done(table: Table) -> bool:
    """Return whether an earlier attempt of the same run has published the table."""
    return table.run_id is not None and table.notes().get("run_id") == table.run_id


def _run_once(table: Table, job: Job) -> None:
    if _is_done(table):
        logger.info("%s was already loaded by run %s", table.path, table.run_id)
    else:
        job()


def _load_dimensions(
    store: Store, layer: str, names: Sequence[str], load: Callable[[str, Job], object]
) -> None:
    """Load dimensions concurrently. `load` receives a name and a job to load its parents, which must succeed first."""

    def load_with_parents(name: str) -> None:
        parent_jobs = [
            partial(load_with_parents, parent)
            for parent in DIMENSION_DEPENDENCIES.get(name, ())
            if parent in names
        ]
        _run_once(
            store.table(layer, f"dim_{name}"),
            lambda: load(name, lambda: run_concurrently(store.spark, *parent_jobs)),
        )

    parent_names = {
        parent for name in names for parent in DIMENSION_DEPENDENCIES.get(name, ())
    }
    run_concurrently(
        store.spark,
        *(
            partial(load_with_parents, name)
            for name in names
            if name not in parent_names
        ),
    )


def load_staging_dimensions(source: Source, store: Store, names: Sequence[str]) -> None:
    """Reload the staging dimensions. This reassigns their surrogate keys, so the staging fact is dropped first."""

    def load(name: str, load_parents: Job) -> None:
        load_parents()
        reload_dimension(source, store, name)

    fact_table = store.staging("fact_sales")
    _run_once(fact_table, fact_table.drop)
    _load_dimensions(store, "staging", names, load)


def load_staging_fact(
    source: Source,
    store: Store,
    *,
    strict: bool = False,
    copied_through: str | None = None,
) -> None:
    def load() -> None:
        baseline_metadata = build_baseline_metadata(
            CheckpointStore.of(source, store), copied_through
        )
        rebuild_staging_fact(source, store, baseline_metadata, strict=strict)

    _run_once(store.staging("fact_sales"), load)


def load_warehouse_dimensions(
    source: Source, store: Store, names: Sequence[str]
) -> None:
    def load(name: str, load_parents: Job) -> None:
        if name == "date":
            store.warehouse("dim_date").replace(store.staging("dim_date").read())
        else:
            merge_dimension(source, store, name, after=load_parents)

    _load_dimensions(store, "warehouse", names, load)


def run_nightly(
    source: Source,
    store: Store,
    *,
    strict: bool = False,
    copied_through: str | None = None,
) -> None:
    """Load all staging and warehouse tables. A failed job stops its downstream jobs.

    Every job is idempotent. If the store has a `run_id`, a retry also skips the tables that this run has
    already published. `copied_through` is the last log sequence number (LSN) reflected in the order tables,
    after which CDC apply resumes; it defaults to the source's own apply checkpoints.
    """
    run_concurrently(
        store.spark, *(partial(source.verify, name) for name in SOURCE_TABLES)
    )
    load_staging_dimensions(source, store, ALL_DIMENSIONS)
    run_concurrently(
        store.spark,
        partial(
            load_staging_fact,
            source,
            store,
            strict=strict,
            copied_through=copied_through,
        ),
        partial(load_warehouse_dimensions, source, store, ALL_DIMENSIONS),
    )
    _run_once(
        store.warehouse("fact_sales"), partial(publish_baseline, store, strict=strict)
    )


def reload_sales(
    source: Source,
    store: Store,
    *,
    strict: bool = False,
    copied_through: str | None = None,
) -> None:
    """Reload only the sales fact and its four dimensions, in both staging and the warehouse."""

    def load_staging() -> None:
        load_staging_dimensions(source, store, FACT_DIMENSIONS)
        load_staging_fact(source, store, strict=strict, copied_through=copied_through)

    run_concurrently(
        store.spark,
        load_staging,
        partial(load_warehouse_dimensions, source, store, FACT_DIMENSIONS),
    )
    publish_baseline(store, strict=strict)


def ensure_fact_sales_loaded(
    source: Source, store: Store, *, strict: bool = False
) -> None:
    """Load the warehouse fact if it does not exist, so that CDC can start before the first nightly load."""
    if not store.warehouse("fact_sales").exists():
        reload_sales(source, store, strict=strict)


def summarize_tables(store: Store) -> DataFrame:
    """Compute the row count, current row count and net sales of every nightly table from its stored data."""

    def summarize_table(layer: str, name: str) -> DataFrame:
        df = store.table(layer, name).read()
        current_rows_expr = (
            "count_if(is_current = 1)" if "is_current" in df.columns else "count(*)"
        )
        net_sales_expr = (
            ADDITIVE_TOTALS["net_sales"]
            if "net_sales" in df.columns
            else f"CAST(NULL AS {TOTAL_TYPE})"
        )
        return df.selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"{current_rows_expr} AS current_rows",
            f"{net_sales_expr} AS net_sales",
        )

    return union_by_name(
        summarize_table(layer, name) for layer in LAYERS for name in LAYER_TABLES
    )


def nightly_refresh(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    run_id: str | None = None,
    strict: bool = False,
    copied_through: str | None = None,
) -> DataFrame:
    """Run the full nightly load and summarize the loaded tables. Reuse a `run_id` to resume an interrupted run."""
    store = Store.at(spark, target_dir, run_id)
    run_nightly(
        open_source(spark, source_dir),
        store,
        strict=strict,
        copied_through=copied_through,
    )
    return summarize_tables(store)


def stage_fact_sales(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the staging fact after reloading the staging dimensions it references."""
    source = open_source(spark, source_dir)
    store = Store.at(spark, target_dir)
    load_staging_dimensions(source, store, FACT_DIMENSIONS)
    load_staging_fact(source, store, strict=strict)
    return store.staging("fact_sales").read()


def warehouse_fact_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    strict: bool = False,
    copied_through: str | None = None,
) -> DataFrame:
    """Publish a new baseline of the warehouse fact and return it without its dimension keys."""
    store = Store.at(spark, target_dir)
    reload_sales(
        open_source(spark, source_dir),
        store,
        strict=strict,
        copied_through=copied_through,
    )
    return store.warehouse("fact_sales").read().drop(*DIMENSION_KEYS)
