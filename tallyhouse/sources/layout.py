"""Partitioning for incrementally updated tables. The layout is independent of table size.

Changes cluster in recent orders, so most tables are partitioned by id range. A batch then reads and overwrites
only the affected partitions. Immutable rows, such as closed versions, are stored separately from mutable rows.
"""

from __future__ import annotations

from tallyhouse.sources.schemas import ENTITIES

IDS_PER_RANGE = 1 << 20
MAX_RANGES = 2048
FEW_RANGES_THRESHOLD = 8

# Parquet v2 delta-encodes increasing ids and log positions.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Keeping one writer open per partition lets a task skip the pre-write sort when it covers only a few ranges.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

BASELINE, VERSIONS = "baseline-", "versions-"

_ORDER_PARTITIONED_TABLES = (
    "clean/cdc_orders",
    "clean/cdc_order_details",
    "replicas/order_headers",
    "replicas/order_details",
    "quarantine/headerless_changes",
    "reports/new_order_totals",
    "state/backlog_changes",
    "state/counted_line_changes",
    "state/order_entry_inserts",
    "state/streamed_fact_changes",
)


def _id_range_expr(column: str) -> str:
    """Return the SQL expression for an id's range. The modulo bounds the partition count for any id distribution."""
    return f"pmod({column} div {IDS_PER_RANGE}, {MAX_RANGES})"


def order_range_expr() -> str:
    """Return the SQL expression for the order id range that a fact row is stored in."""
    return _id_range_expr("order_id")


def spans_few_ranges(max_key: int) -> bool:
    """Return whether keys up to `max_key` span few enough ranges for every task to write to all of them."""
    return max_key < FEW_RANGES_THRESHOLD * IDS_PER_RANGE


def _history_partition_expr(key_column: str) -> str:
    return f"concat(if(is_current = 1, 'current-', 'closed-'), {_id_range_expr(key_column)})"


def get_partition_expr(layer: str, table: str) -> str | None:
    """Return a table's SQL partition expression, or None if the table is always written in full."""
    partition_exprs = {
        **dict.fromkeys(_ORDER_PARTITIONED_TABLES, _id_range_expr("order_id")),
        **{
            f"warehouse/dim_{dimension}": _history_partition_expr(f"{dimension}_key")
            for dimension in (*ENTITIES, "geography")
        },
        **{
            f"raw/cdc_{log}": "date(loaded_at)"
            for log in ("orders", "order_details", "customers")
        },
        "warehouse/fact_sales": f"concat(nvl2(source_table, '{VERSIONS}', '{BASELINE}'), {_id_range_expr('order_id')})",
        "warehouse/product_stream_history": _history_partition_expr("product_id"),
        "raw/product_extracts": "date(extracted_at)",
        "raw/captured_extracts": "concat(entity, '-', date(extracted_at))",
        "clean/cdc_customers": "trunc(date(processed_at), 'month')",
        "reports/arrival_counts": "trunc(date(window_start), 'month')",
        "replicas/customers": "pmod(xxhash64(customer_id), 16)",
    }
    return partition_exprs.get(f"{layer}/{table}")
