"""Full reloads of the staging dimensions.

Values are copied exactly as extracted; cleaning happens in the warehouse layer. Surrogate keys run 1..n and are
reassigned on every load, so they are valid only for the staging fact from the same load.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.functions.addresses import ADDRESS, with_ship_address
from tallyhouse.functions.dates import FIRST_YEAR, LAST_YEAR, date_key
from tallyhouse.operators.numbering import with_surrogate_key
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.source import Source, SourceFolder
from tallyhouse.sources.store import Store

logger = logging.getLogger(__name__)

ENTITIES_WITH_ADDRESS = ("customer", "supplier", "employee")


def build_calendar(spark: SparkSession) -> DataFrame:
    """Build the date dimension with one row per day. Days of the week run from Monday (1) to Sunday (7)."""
    days = spark.sql(
        f"SELECT explode(sequence(DATE '{FIRST_YEAR}-01-01', DATE '{LAST_YEAR}-12-31')) AS full_date"
    )
    return days.withColumn("date_key", date_key("full_date")).selectExpr(
        "date_key",
        "full_date",
        "day(full_date) AS day_number",
        "date_format(full_date, 'EEEE') AS day_name",
        "weekday(full_date) + 1 AS day_of_week",
        "month(full_date) AS month_number",
        "date_format(full_date, 'MMMM') AS month_name",
        "quarter(full_date) AS quarter_number",
        "year(full_date) AS year_number",
        "weekday(full_date) >= 5 AS is_weekend",
    )


def ship_addresses(source: Source) -> DataFrame:
    """Return the shipping address of every order with a non-null country."""
    return (
        with_ship_address(source.table("order_headers"))
        .filter("country IS NOT NULL")
        .select(*ADDRESS)
    )


def get_distinct_addresses(source: Source) -> DataFrame:
    """Return each distinct raw address in the latest source data, with the number of orders shipped to it."""
    entity_addresses = [
        source.newest_extract(entity).select(*ADDRESS)
        for entity in ENTITIES_WITH_ADDRESS
    ]
    all_addresses = union_by_name(
        [*entity_addresses, ship_addresses(source).withColumn("shipped_to", lit(True))]
    )
    return all_addresses.groupBy(*ADDRESS).agg(count("shipped_to").alias("order_count"))


def build_staging_dimension(source: Source, name: str) -> DataFrame:
    """Build a staging dimension. `name` is 'date', 'geography' or one of the extracted entities."""
    if name == "date":
        return build_calendar(source.spark)
    if name == "geography":
        return with_surrogate_key(
            materialize(get_distinct_addresses(source).drop("order_count")),
            ADDRESS,
            "geography_key",
        )
    return with_surrogate_key(
        source.newest_extract(name).drop("extracted_at"), [f"{name}_id"], f"{name}_key"
    )


@scratch_scope()
def reload_dimension(source: Source, store: Store, name: str) -> DataFrame:
    """Atomically overwrite a staging dimension. Readers see the previous load until the commit succeeds."""
    pending_write = store.staging(f"dim_{name}").draft_replace(
        build_staging_dimension(source, name)
    )
    pending_write.publish(report={"row_count": pending_write.row_count})
    logger.info("staging dim_%s: loaded %d rows", name, pending_write.row_count)
    return pending_write.written()


def stage_dim_geography(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reload the geography dimension shared by customers, suppliers, employees and shipments."""
    return reload_dimension(
        SourceFolder(spark, source_dir), Store.at(spark, target_dir), "geography"
    )


def stage_dim_customer(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reload the staging customers from the latest extract."""
    return reload_dimension(
        SourceFolder(spark, source_dir), Store.at(spark, target_dir), "customer"
    )


def stage_dim_employee(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reload the staging employees from the latest extract."""
    return reload_dimension(
        SourceFolder(spark, source_dir), Store.at(spark, target_dir), "employee"
    )


def stage_dim_category(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reload the staging product categories from the latest extract."""
    return reload_dimension(
        SourceFolder(spark, source_dir), Store.at(spark, target_dir), "category"
    )


def stage_dim_supplier(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reload the staging suppliers from the latest extract."""
    return reload_dimension(
        SourceFolder(spark, source_dir), Store.at(spark, target_dir), "supplier"
    )


def stage_dim_product(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reload the staging products from the latest extract."""
    return reload_dimension(
        SourceFolder(spark, source_dir), Store.at(spark, target_dir), "product"
    )
