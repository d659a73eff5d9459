"""Streaming order reports: the unshipped order backlog and new order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.changes.logs import (
    CHANGE_KEY,
    DELETE,
    EFFECTIVE_CHANGE_FILTER,
    HEADER_LOG,
    INSERT,
    LINE_LOG,
    POSITION_COLUMNS,
)
from tallyhouse.functions.money import TOTAL_TYPE, with_amounts
from tallyhouse.operators.rows import earliest, get_latest_records, union_by_name
from tallyhouse.operators.timeline import Timeline
from tallyhouse.sources.source import SourceFolder
from tallyhouse.sources.store import Store
from tallyhouse.streaming.batches import Batch, Ledger, await_streams, start_stream

BACKLOG_COLUMNS = ("order_id", "ship_via", "freight", "required_date")
UNSHIPPED = "shipped_date IS NULL"

# A line belongs to a new order if it arrives within this interval before or after the header.
ORDER_ENTRY_WINDOW = "INTERVAL 1 HOUR"


def aggregate_backlog(open_orders: DataFrame) -> DataFrame:
    return open_orders.groupBy("ship_via").agg(
        expr("count(*) AS open_orders"),
        expr("CAST(coalesce(sum(freight), 0) AS decimal(22,4)) AS open_freight"),
        expr("min(required_date) AS earliest_required"),
    )


def stream_order_backlog(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Publish the unshipped order backlog per carrier after each batch of header changes and return the latest result.

    A minimum date cannot be updated incrementally when an order is removed, so the open orders are kept as state.
    They are a small fraction of all orders, and each batch recomputes only those it affects.
    """
    source = SourceFolder(spark, source_dir)
    store = Store.at(spark, target_dir)
    initial_state = store.state("orders_open_at_start")
    current_state = store.state("open_orders")
    backlog_table = store.report("order_backlog")
    if not initial_state.exists():
        initial_state.replace(
            source.table("order_headers").filter(UNSHIPPED).select(*BACKLOG_COLUMNS)
        )

    def update_backlog(batch: Batch) -> None:
        ledger = Ledger(store.state("backlog_changes"), batch, CHANGE_KEY)
        affected_orders = ledger.touched_orders()
        initial_orders = initial_state.read()
        # Snapshot rows have a null log position, so they sort before every change.
        order_versions = union_by_name(
            [
                ledger.changes_of(affected_orders),
                initial_orders.join(affected_orders, "order_id", "semi"),
            ]
        )
        latest_df = get_latest_records(order_versions, ["order_id"], *CHANGE_KEY)
        unshipped_df = latest_df.filter(
            f"{UNSHIPPED} AND NOT operation <=> {DELETE}"
        ).select(*BACKLOG_COLUMNS)
        unchanged_df = (
            current_state.read() if current_state.exists() else initial_orders
        ).join(affected_orders, "order_id", "anti")
        backlog_table.replace(
            aggregate_backlog(
                current_state.replace(union_by_name([unshipped_df, unchanged_df]))
            )
        )
        ledger.publish()

    changes = source.stream(HEADER_LOG.table).filter(EFFECTIVE_CHANGE_FILTER)
    backlog_changes = changes.select(
        *CHANGE_KEY, *BACKLOG_COLUMNS, "shipped_date", "processed_at"
    )
    await_streams(
        start_stream(backlog_changes, store, "order_backlog", update_backlog, every)
    )
    return (
        backlog_table.read()
        if backlog_table.exists()
        else aggregate_backlog(initial_state.read())
    )


def compute_new_order_totals(inserts: DataFrame) -> DataFrame:
    """For each header insert, count and sum the order's line inserts that arrived within the entry window.

    Instead of joining headers to lines, take the difference between the order's running totals at the window
    bounds. An order with many headers and many lines then still needs only one pass.
    """
    headers = inserts.filter(f"source_table = '{HEADER_LOG.source_table}'")
    lines = inserts.filter(f"source_table = '{LINE_LOG.source_table}'")

    def build_sort_key(timestamp_expr: str, tiebreaker: int) -> str:
        micros = (
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0000-01-01', {timestamp_expr})"
        )
        return f"concat(lpad({micros}, 19, '0'), {tiebreaker}, start_lsn, seq_val)"

    start_key = build_sort_key(f"processed_at - {ORDER_ENTRY_WINDOW}", 0)
    end_key = build_sort_key(f"processed_at + {ORDER_ENTRY_WINDOW}", 2)
    window_bounds = f"stack(2, {start_key}, -1, {end_key}, 1) AS (step, sign)"
    events = union_by_name(
        [
            headers.selectExpr(
                "order_id", *POSITION_COLUMNS, "customer_id", window_bounds
            ),
            lines.selectExpr(
                "order_id",
                f"{build_sort_key('processed_at', 1)} AS step",
                f"CAST(net_sales AS {TOTAL_TYPE}) AS net",
            ),
        ]
    )
    running_totals = Timeline.of(events, "order_id").before(
        events,
        total={
            "lines_so_far": "int(net IS NOT NULL)",
            "net_so_far": "coalesce(net, 0)",
        },
    )
    totals = (
        running_totals.filter("sign IS NOT NULL")
        .groupBy(*POSITION_COLUMNS, "order_id", "customer_id")
        .agg(
            expr("sum(sign * lines_so_far) AS line_count"),
            expr(
                f"CAST(sum(if(sign > 0, net_so_far, -net_so_far)) AS {TOTAL_TYPE}) AS net_sales"
            ),
        )
    )
    return totals.filter("line_count > 0")


def _union_inserts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    common_columns = (*POSITION_COLUMNS, "order_id", "processed_at")
    insert_filter = f"operation = {INSERT}"
    line_inserts = with_amounts(
        lines.filter(insert_filter), price_in_cents=True
    ).select(*common_columns, "net_sales")
    return union_by_name(
        [
            HEADER_LOG.tagged(
                headers.filter(insert_filter).select(*common_columns, "customer_id")
            ),
            LINE_LOG.tagged(line_inserts),
        ]
    )


def stream_new_order_totals(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Compute each new order's totals from the line inserts that arrive within an hour of its header."""
    source = SourceFolder(spark, source_dir)
    store = Store.at(spark, target_dir)
    totals_table = store.report("new_order_totals")

    def update_totals(batch: Batch) -> None:
        ledger = Ledger(
            store.state("order_entry_inserts"),
            batch,
            ("source_table", *POSITION_COLUMNS),
            earliest,
        )
        affected_orders = ledger.touched_orders()
        totals_table.draft_merge(
            compute_new_order_totals(ledger.changes_of(affected_orders)),
            affected_orders,
        ).publish()
        ledger.publish()

    inserts = _union_inserts(
        source.stream(HEADER_LOG.table), source.stream(LINE_LOG.table)
    )
    await_streams(start_stream(inserts, store, "new_orders", update_totals, every))
    if totals_table.exists():
        return totals_table.read()
    return compute_new_order_totals(
        _union_inserts(
            source.table(HEADER_LOG.table), source.table(LINE_LOG.table)
        ).limit(0)
    )
