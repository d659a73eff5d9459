"""The staging sales fact: one row per order line, with dimension keys and exact amounts."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, when

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.addresses import (
    ADDRESS,
    filter_matchable_addresses,
    with_ship_address,
)
from tallyhouse.functions.dates import DATE_KEYS, order_date_keys
from tallyhouse.functions.money import (
    FACT_AMOUNTS,
    SALES_AMOUNTS,
    allocate_freight,
    with_fact_amounts,
)
from tallyhouse.functions.text import transform_text_columns, strip_whitespace, trimmed
from tallyhouse.operators.joins import clustered_join, lookup
from tallyhouse.operators.key_maps import KeyMap, with_lowest_key
from tallyhouse.operators.numbering import with_row_number_from_serial
from tallyhouse.operators.rows import observe_metrics
from tallyhouse.quality.profile import build_validated_profile
from tallyhouse.session import run_concurrently
from tallyhouse.sources.layout import order_range_expr
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.source import Source, SourceFolder
from tallyhouse.sources.store import Store

logger = logging.getLogger(__name__)

REQUIRED_DIMENSIONS = ("product", "customer", "employee")
FACT_DIMENSIONS = (*REQUIRED_DIMENSIONS, "geography")
DIMENSION_KEYS = tuple(f"{name}_key" for name in FACT_DIMENSIONS)

LINE_KEY = ("order_id", "product_id")
LINE_COLUMNS = (
    *LINE_KEY,
    "customer_id",
    "employee_id",
    *DATE_KEYS,
    "unit_price",
    "quantity",
    "discount",
    *FACT_AMOUNTS,
)

# Marks a row that exists but has no surrogate key assigned. Real keys start at 1.
PLACEHOLDER_KEY = 0

HAS_REQUIRED_KEYS = " AND ".join(
    f"{name}_key IS NOT NULL" for name in REQUIRED_DIMENSIONS
)

# Rejection rules as (reason, failure condition, lookup value). Staging accepts
# a line without an order date; only the warehouse rejects it.
_LOOKUP_CHECKS = (
    ("header", "has_header IS NULL", "order_id"),
    ("product", "product_key IS NULL", "product_id"),
    ("customer", "has_header AND customer_key IS NULL", "customer_id"),
    ("employee", "has_header AND employee_key IS NULL", "employee_id"),
    ("order_date", "has_header AND order_date_key IS NULL", "CAST(order_date AS date)"),
)

_OPTIONAL_ADDRESS_FIELDS = ["region", "postal_code", "address"]


def conform_orders(headers: DataFrame) -> DataFrame:
    """Trim the customer id and add date keys and a `has_header` flag to the order headers."""
    return headers.withColumns(
        {
            "customer_id": strip_whitespace("customer_id"),
            "has_header": lit(True),
            **order_date_keys(),
        }
    )


def with_freight_share(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate each order's freight evenly across its lines. A grouped count, unlike a window, is safe under skew."""
    orders_with_counts = orders.join(lines.groupBy("order_id").count(), "order_id")
    return orders_with_counts.withColumn(
        "allocated_freight", allocate_freight("freight", col("count"))
    ).drop("count")


def with_geography_key(orders: DataFrame, geography: DataFrame) -> DataFrame:
    """Look up the geography key by trimmed shipping address, treating null and empty optional fields as equal.

    If several variants of an address match, the lowest key is used.
    """
    dim_addresses = filter_matchable_addresses(trimmed(geography, *ADDRESS)).fillna(
        "", _OPTIONAL_ADDRESS_FIELDS
    )
    trimmed_orders = transform_text_columns(
        with_ship_address(orders),
        ADDRESS,
        lambda name: when(col(name) != "", strip_whitespace(name)),
    )
    return with_lowest_key(
        trimmed_orders.fillna("", _OPTIONAL_ADDRESS_FIELDS),
        dim_addresses,
        ADDRESS,
        "geography_key",
    )


def _build_key_maps(
    spark: SparkSession, dimensions: Mapping[str, DataFrame]
) -> list[KeyMap]:
    lookup_dfs = (
        dimensions[name].select(f"{name}_id", f"{name}_key")
        for name in REQUIRED_DIMENSIONS
    )
    return run_concurrently(spark, *(partial(KeyMap, df) for df in lookup_dfs))


def with_header_and_keys(
    lines: DataFrame, orders: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add header columns and the required dimension keys to each line, leaving nulls where a lookup fails.

    Customers and employees are looked up per order, before the join fans out to one row per line.
    """
    products, customers, employees = _build_key_maps(lines.sparkSession, dimensions)
    return lookup(
        products.added_to(lines),
        employees.added_to(customers.added_to(orders)),
        "order_id",
    )


def _build_lines_with_freight(
    source: Source, dimensions: Mapping[str, DataFrame]
) -> tuple[DataFrame, bool]:
    """Return the lines with their headers, keys and allocated freight, and whether they are clustered by order range."""
    products, customers, employees = _build_key_maps(source.spark, dimensions)
    orders = conform_orders(source.table("order_headers"))
    header_columns = [
        "order_id",
        "customer_id",
        "employee_id",
        "order_date",
        *DATE_KEYS,
        "freight",
        "has_header",
    ]
    if "geography" in dimensions:
        orders = with_geography_key(orders, dimensions["geography"])
        header_columns.append("geography_key")
    orders = employees.added_to(customers.added_to(orders.select(*header_columns)))
    lines = clustered_join(
        source.table("order_details"),
        orders,
        "order_id",
        cluster=order_range_expr(),
        count_as="lines",
    )
    freight = when(col("has_header"), allocate_freight("freight", col("lines")))
    return (
        products.added_to(lines.withColumn("allocated_freight", freight)),
        products.is_broadcast,
    )


def build_fact_lines(source: Source, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Build lines with headers, required keys and all four amounts, plus a geography key if that dimension is given."""
    lines, _ = _build_lines_with_freight(source, dimensions)
    return with_fact_amounts(lines)


def build_placeholder_dimensions(source: Source) -> dict[str, DataFrame]:
    """Build the required dimensions with placeholder keys, for runs that only check which ids exist."""
    key = lit(PLACEHOLDER_KEY).cast("bigint")
    return {
        name: source.newest_extract(name).withColumn(f"{name}_key", key)
        for name in REQUIRED_DIMENSIONS
    }


def lookup_failures(enriched_lines: DataFrame) -> DataFrame:
    """Return one row per order line and failed lookup."""
    checks = ", ".join(
        f"'{reason}', {condition}, CAST({value} AS string)"
        for reason, condition, value in _LOOKUP_CHECKS
    )
    return (
        enriched_lines.filter(f"NOT ({HAS_REQUIRED_KEYS}) OR order_date_key IS NULL")
        .selectExpr(
            *LINE_KEY,
            f"stack({len(_LOOKUP_CHECKS)}, {checks}) AS (reason, failed, failed_value)",
        )
        .filter("failed")
        .drop("failed")
    )


@scratch_scope()
def rebuild_staging_fact(
    source: Source, store: Store, handover: dict, *, strict: bool = False
) -> dict:
    """Rebuild the fact table against the stored staging dimensions and return its load report.

    Lines that fail a required lookup are quarantined; in `strict` mode they also fail the load. Unmatched
    addresses are only counted. `handover` records which CDC changes the order tables already include, and is
    committed with the data for the warehouse load to use.
    """
    table = store.staging("fact_sales")
    table.drop()
    dimensions = {name: store.staging(f"dim_{name}").read() for name in FACT_DIMENSIONS}
    lines, clustered = _build_lines_with_freight(source, dimensions)
    # The lines are materialized for row numbering. Sales amounts derive from other columns, so compute them afterwards.
    base_columns = [name for name in LINE_COLUMNS if name not in SALES_AMOUNTS]
    lines = lines.selectExpr(*base_columns, *DIMENSION_KEYS, "has_header", "order_date")
    observed_df, observation = observe_metrics(
        lines.sortWithinPartitions(~expr(HAS_REQUIRED_KEYS)).withColumn(
            "serial", monotonically_increasing_id()
        ),
        quarantined_lines=f"count_if(NOT ({HAS_REQUIRED_KEYS}))",
        lines_without_geography=f"count_if({HAS_REQUIRED_KEYS} AND geography_key IS NULL)",
    )
    enriched_lines = materialize(observed_df, dense=True)
    metrics = observation.get
    valid_lines = with_fact_amounts(
        enriched_lines.filter(HAS_REQUIRED_KEYS)
    ).selectExpr(
        *LINE_COLUMNS,
        "geography_key IS NOT NULL AS has_geography",
        *DIMENSION_KEYS,
        "serial",
    )
    pending_write, quarantined_df = run_concurrently(
        source.spark,
        lambda: table.draft_replace(
            with_row_number_from_serial(valid_lines, "serial", "sales_key")
        ),
        lambda: store.quarantine("staging_fact").replace(
            lookup_failures(enriched_lines).filter("reason <> 'order_date'")
        ),
    )
    if strict and metrics["quarantined_lines"]:
        pending_write.discard()
        raise DataQualityError(
            f"{metrics['quarantined_lines']} lines fail a required lookup, such as {quarantined_df.first()}"
        )
    report = build_validated_profile(pending_write.written()) | metrics
    pending_write.publish(report=report, handover=handover, clustered=clustered)
    logger.info("staging fact_sales: %s", report)
    return report


def fact_lookup_failures(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Report every line that the fact load would reject, with all failure reasons, without loading the fact table."""
    source = SourceFolder(spark, source_dir)
    orders = conform_orders(source.table("order_headers"))
    enriched_lines = with_header_and_keys(
        source.table("order_details"), orders, build_placeholder_dimensions(source)
    )
    return (
        Store.at(spark, target_dir)
        .quarantine("lookup_failures")
        .replace(lookup_failures(enriched_lines))
    )
