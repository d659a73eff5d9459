"""Product history and product sales, updated incrementally as extracts and line changes arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.changes.logs import CHANGE_KEY, LINE_LOG, UPSERT_FILTER
from tallyhouse.functions.dates import timestamp
from tallyhouse.functions.money import total, with_amounts
from tallyhouse.operators.history import versions
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.source import SourceFolder
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import PendingWrite, Table
from tallyhouse.streaming.batches import Batch, Ledger, await_streams, start_stream
from tallyhouse.warehouse.members import DIMENSIONS, conform_products

PRODUCT_DIMENSION = DIMENSIONS["product"]


def _rebuild_history_since(
    history: Table, extracts: DataFrame, since: Column
) -> PendingWrite:
    """Roll the history back to just before `since` and replay the extracts from that point on.

    An in-order extract is the only one processed; a late-arriving extract also replays all subsequent ones.
    Versions that ended before `since` are unchanged.
    """
    conformed_extracts = conform_products(extracts.filter(col("extracted_at") >= since))
    if not history.exists():
        return history.draft_replace(
            versions(PRODUCT_DIMENSION.compare(conformed_extracts))
        )
    affected_versions = history.read().filter(
        col("end_date").isNull() | (col("end_date") >= since)
    )
    rebuilt_versions = versions(
        PRODUCT_DIMENSION.compare(
            conformed_extracts, affected_versions.filter(col("start_date") < since)
        )
    )
    return history.draft_merge(
        rebuilt_versions,
        affected_versions.select("product_id", "version", "is_current"),
    )


def stream_scd2_product(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return the SCD Type 2 product history. Extracts may arrive out of order.

    All extracted rows are archived, because an extract with no changes can still start a new version if a
    late-arriving extract with different values immediately precedes it.
    """
    source = SourceFolder(spark, source_dir)
    store = Store.at(spark, target_dir)
    archive = store.raw("product_extracts")
    history = store.warehouse("product_stream_history")

    def update_history(batch: Batch) -> None:
        batch.publish_once(archive, lambda: archive.draft_append(batch.rows))
        since = batch.rows.selectExpr("min(extracted_at)").first()[0]
        if since is not None:
            batch.publish_once(
                history,
                lambda: _rebuild_history_since(
                    history, archive.read(), timestamp(since)
                ),
            )

    await_streams(
        start_stream(
            source.stream("product_extracts"),
            store,
            "product_history",
            update_history,
            every,
        )
    )
    return history.read_or_empty(
        versions(PRODUCT_DIMENSION.compare(PRODUCT_DIMENSION.loads(source)))
    )


def _compute_deltas(changes: DataFrame, direction: int = 1) -> DataFrame:
    """Compute line, quantity and net deltas: after images add, before images subtract. `direction=-1` reverses them."""
    signed_df = with_amounts(changes, price_in_cents=True).selectExpr(
        "*", f"if({UPSERT_FILTER}, 1L, -1L) * {direction} AS sign"
    )
    return signed_df.selectExpr(
        "product_id",
        "sign AS line_delta",
        "sign * quantity AS quantity_delta",
        "if(sign > 0, net_sales, -net_sales) AS net_delta",
        f"{direction}L AS changes",
    )


def _aggregate_deltas(*deltas: DataFrame) -> DataFrame:
    return (
        union_by_name(deltas)
        .groupBy("product_id")
        .agg(
            F.sum("line_delta").alias("line_delta"),
            F.sum("quantity_delta").alias("quantity_delta"),
            total("net_delta"),
            F.sum("changes").alias("changes"),
        )
    )


def stream_product_sales_delta(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return each product's line count, quantity and net sales deltas, using only the order line log."""
    source = SourceFolder(spark, source_dir)
    store = Store.at(spark, target_dir)
    totals_table = store.report("product_sales_delta")
    template_df = _aggregate_deltas(_compute_deltas(source.table(LINE_LOG.table)))

    def apply_deltas(batch: Batch) -> None:
        ledger = Ledger(store.state("counted_line_changes"), batch, CHANGE_KEY)
        updated_totals = _aggregate_deltas(
            totals_table.read_or_empty(template_df),
            _compute_deltas(ledger.accepted),
            _compute_deltas(ledger.displaced, -1),
        )
        batch.publish_once(
            totals_table,
            lambda: totals_table.draft_replace(updated_totals.filter("changes > 0")),
        )
        ledger.publish()

    await_streams(
        start_stream(
            source.stream(LINE_LOG.table),
            store,
            "product_sales_delta",
            apply_deltas,
            every,
        )
    )
    return totals_table.read_or_empty(template_df).drop("changes")
