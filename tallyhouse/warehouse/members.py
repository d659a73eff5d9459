"""Natural keys and change detection rules for each warehouse dimension."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode

from tallyhouse.functions.addresses import ADDRESS
from tallyhouse.functions.text import normalized, trimmed
from tallyhouse.operators.history import compare_loads
from tallyhouse.operators.rows import earliest, union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import CATEGORY, CUSTOMER, EMPLOYEE, PRODUCT, SUPPLIER
from tallyhouse.sources.source import Source
from tallyhouse.staging.dimensions import ENTITIES_WITH_ADDRESS, ship_addresses


@dataclass(frozen=True)
class Dimension:
    """An SCD2 dimension. `loads` returns one row per member and extract; any `tracked` change creates a version."""

    name: str
    identity: tuple[str, ...]
    tracked: tuple[str, ...]
    loads: Callable[[Source], DataFrame]
    spelling: Callable[..., DataFrame] | None = None

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    def identified(self, df: DataFrame) -> DataFrame:
        """Normalize the natural key columns of source rows to the form stored in the warehouse."""
        return self.spelling(df, *self.identity) if self.spelling else df

    def nights(self, source: Source) -> set[datetime]:
        """Return the timestamps of the extracts that `loads` reads."""
        entities = ENTITIES_WITH_ADDRESS if self.identity == ADDRESS else [self.name]
        return set().union(
            *run_concurrently(
                source.spark, *(partial(source.nights, entity) for entity in entities)
            )
        )

    def compare(
        self, loads_df: DataFrame, current_df: DataFrame | None = None
    ) -> DataFrame:
        return compare_loads(loads_df, self.identity, self.tracked, current_df)


def _build_tracked_exprs(
    columns: dict[str, str], text: str = "trim({})", **overrides: str
) -> tuple[str, ...]:
    """Build comparison expressions for all columns after the ID. Strings use the `text` template unless overridden."""
    _, *attributes = columns.items()
    return tuple(
        overrides.get(name, text.format(name) if dtype == "string" else name)
        for name, dtype in attributes
    )


def normalize_customers(df: DataFrame) -> DataFrame:
    """Normalize all customer text, since it is entered manually, and drop rows whose normalized ID is null."""
    return normalized(df, *CUSTOMER).filter("customer_id IS NOT NULL")


def conform_products(df: DataFrame) -> DataFrame:
    return df.withColumn("discontinued", col("discontinued").cast("tinyint"))


def _customer_loads(source: Source) -> DataFrame:
    customers_df = normalize_customers(
        source.extracts("customer").selectExpr("*", "customer_id AS raw_id")
    )
    # Repartition by ID so that this deduplication and the later comparison across extracts share one shuffle.
    return earliest(
        customers_df.repartition("customer_id"),
        ["customer_id", "extracted_at"],
        "raw_id",
    ).drop("raw_id")


def _employee_loads(source: Source) -> DataFrame:
    date_casts = {name: col(name).cast("date") for name in ("birth_date", "hire_date")}
    return source.extracts("employee").withColumns(date_casts)


def _geography_loads(source: Source) -> DataFrame:
    """Return the distinct addresses per extract. Orders have no history, so their addresses go in the latest one."""
    entities_df = union_by_name(
        source.extracts(entity).select(*ADDRESS, "extracted_at")
        for entity in ENTITIES_WITH_ADDRESS
    )
    shipments_df = ship_addresses(source).withColumn(
        "extracted_at", entities_df.selectExpr("max(extracted_at)").scalar()
    )
    addresses_df = trimmed(union_by_name([entities_df, shipments_df]), *ADDRESS).filter(
        "extracted_at IS NOT NULL"
    )
    # Group by address only, so the comparison across extracts needs no additional shuffle.
    extract_times_df = addresses_df.groupBy(*ADDRESS).agg(
        collect_set("extracted_at").alias("nights")
    )
    return extract_times_df.select(*ADDRESS, explode("nights").alias("extracted_at"))


DIMENSIONS = {
    dimension.name: dimension
    for dimension in (
        Dimension("geography", ADDRESS, (), _geography_loads, trimmed),
        Dimension(
            "customer",
            ("customer_id",),
            _build_tracked_exprs(CUSTOMER, text="{}"),
            _customer_loads,
            normalized,
        ),
        Dimension(
            "category",
            ("category_id",),
            _build_tracked_exprs(CATEGORY),
            lambda source: source.extracts("category"),
        ),
        Dimension(
            "supplier",
            ("supplier_id",),
            _build_tracked_exprs(SUPPLIER),
            lambda source: source.extracts("supplier"),
        ),
        Dimension(
            "product",
            ("product_id",),
            _build_tracked_exprs(PRODUCT, discontinued="coalesce(discontinued, 0)"),
            lambda source: conform_products(source.extracts("product")),
        ),
        Dimension(
            "employee",
            ("employee_id",),
            _build_tracked_exprs(EMPLOYEE, text="coalesce(trim({}), '')"),
            _employee_loads,
        ),
    )
}
