"""Diagnostic reports on how the SCD2 loads process the retained extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.functions.addresses import ADDRESS
from tallyhouse.functions.text import normalized
from tallyhouse.operators.history import compute_load_statistics
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.schemas import CATEGORY, EMPLOYEE, ENTITIES, PRODUCT, SUPPLIER
from tallyhouse.sources.source import Source, SourceFolder
from tallyhouse.sources.store import Store
from tallyhouse.warehouse.dimensions import scd2_dim_customer
from tallyhouse.warehouse.members import DIMENSIONS

CONTACT_COLUMNS = ("company_name", "contact_name", "contact_title", "phone", "fax")
SAMPLE_SIZE = 10

# SQL templates that serialize each data type for hashing. Numeric types fall back to a string cast.
_FINGERPRINT_TEMPLATES = {
    "string": "trim({})",
    "boolean": "if({}, '1', '0')",
    "timestamp_ntz": "CAST(CAST({} AS date) AS string)",
}


def scd2_run_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new, changed and unchanged members, and closed and inserted versions, per dimension and extract."""
    source = SourceFolder(spark, source_dir)
    return union_by_name(
        compute_load_statistics(dimension.compare(dimension.loads(source))).selectExpr(
            f"'{name}' AS dimension", "*"
        )
        for name, dimension in DIMENSIONS.items()
    )


def _customers_with_previous_values(source: Source) -> DataFrame:
    customer_dimension = DIMENSIONS["customer"]
    column_list = ", ".join([*CONTACT_COLUMNS, *ADDRESS])
    return customer_dimension.compare(customer_dimension.loads(source)).selectExpr(
        "*",
        f"lag(struct({column_list})) OVER (PARTITION BY customer_id ORDER BY start_date) AS old",
    )


def _changed_condition(columns: Sequence[str]) -> str:
    return f"outcome = 'changed' AND NOT ({' AND '.join(f'{name} <=> old.{name}' for name in columns)})"


def customer_column_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customer changes by attribute for each extract. A spike suggests a problem in the source."""
    by_extract = _customers_with_previous_values(
        SourceFolder(spark, source_dir)
    ).groupBy(col("start_date").alias("extracted_at"))
    return by_extract.agg(
        F.expr("count_if(outcome = 'changed') AS changed_customers"),
        F.expr(f"count_if({_changed_condition(ADDRESS)}) AS geography_changes"),
        *(
            F.expr(f"count_if({_changed_condition([name])}) AS {name}_changes")
            for name in CONTACT_COLUMNS
        ),
    )


def customer_change_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return old and new values for the first ten customers changed in the latest extract, for spot checks."""
    source = SourceFolder(spark, source_dir)
    latest_ts = source.extracts("customer").selectExpr("max(extracted_at)").scalar()
    changed_df = (
        _customers_with_previous_values(source)
        .filter("outcome = 'changed'")
        .filter(col("start_date") == latest_ts)
    )
    diff_exprs = [
        expr
        for name in CONTACT_COLUMNS
        for expr in (f"old.{name} AS old_{name}", f"{name} AS new_{name}")
    ]
    report_df = changed_df.selectExpr(
        "customer_id",
        "version - 1 AS old_version",
        f"{_changed_condition(ADDRESS)} AS address_changed",
        *diff_exprs,
    )
    return report_df.orderBy("customer_id").limit(SAMPLE_SIZE)


def _fingerprint_expr(
    columns: dict[str, str], *, null: str = "<NULL>", with_id: bool = False
) -> str:
    fields = list(columns.items())[0 if with_id else 1 :]
    return _hash(
        [
            _FINGERPRINT_TEMPLATES.get(dtype, "CAST({} AS string)").format(name)
            for name, dtype in fields
        ],
        null,
    )


def _hash(exprs: Sequence[str], null: str = "<NULL>") -> str:
    coalesced_exprs = ", ".join(f"coalesce({expr}, '{null}')" for expr in exprs)
    return f"sha2(concat_ws('||', {coalesced_exprs}), 256)"


def dimension_row_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a SHA-256 fingerprint of each extracted row, so stores can be compared without transferring rows."""
    source = SourceFolder(spark, source_dir)
    fingerprint_exprs = {
        "category": _fingerprint_expr(CATEGORY),
        "supplier": _fingerprint_expr(SUPPLIER),
        "product": _fingerprint_expr(PRODUCT),
        "employee": _fingerprint_expr(EMPLOYEE, null="", with_id=True),
    }
    return union_by_name(
        source.extracts(name).selectExpr(
            f"'{name}' AS dimension",
            f"{name}_id AS member_id",
            "extracted_at",
            f"{expr} AS row_hash",
        )
        for name, expr in fingerprint_exprs.items()
    )


def customer_geography_fingerprints(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compute a SHA-256 fingerprint of each stored geography row and customer version, loading an empty store first.

    The customer fingerprint hashes the geography key rather than the address, so it is only comparable across
    stores that share surrogate keys, such as a published copy.
    """
    store = Store.at(spark, target_dir)
    if not store.warehouse("dim_customer").exists():
        scd2_dim_customer(spark, source_dir, store.root)
    hash_inputs = {
        "customer": ("string(geography_key)", *CONTACT_COLUMNS),
        "geography": ADDRESS,
    }
    hashed_df = union_by_name(
        store.warehouse(f"dim_{name}")
        .read()
        .selectExpr(f"'{name}' AS dimension", "*", f"{_hash(exprs)} AS {name}_hash")
        for name, exprs in hash_inputs.items()
    )
    columns = (
        "dimension",
        "customer_id",
        "version",
        *ADDRESS,
        "geography_key",
        "geography_hash",
        "customer_hash",
    )
    return hashed_df.select(*columns)


def dimension_vanished_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return members missing from the latest extract but still current in the warehouse, and when they went missing."""
    source = SourceFolder(spark, source_dir)
    extracts_df = union_by_name(
        source.extracts(name).selectExpr(
            f"'{name}' AS dimension", f"string({name}_id) AS member_id", "extracted_at"
        )
        for name in ENTITIES
    )
    members_df = normalized(extracts_df, "member_id").filter("member_id IS NOT NULL")
    last_seen_df = members_df.groupBy("dimension", "member_id").agg(
        F.max("extracted_at").alias("last_seen_at")
    )
    window_spec = "PARTITION BY dimension ORDER BY extracted_at DESC"
    extract_times_df = (
        extracts_df.drop("member_id")
        .distinct()
        .selectExpr(
            "dimension",
            "extracted_at AS last_seen_at",
            f"lag(extracted_at) OVER ({window_spec}) AS missing_since",
            f"row_number() OVER ({window_spec}) - 1L AS missed_extracts",
        )
    )
    return lookup(last_seen_df, extract_times_df, "dimension", "last_seen_at").filter(
        "missed_extracts > 0"
    )
