"""Audit the loaded tables: the fact's seven foreign keys and each dimension's SCD Type 2 invariants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.functions.dates import DATE_KEYS
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import to_select_exprs, union_by_name
from tallyhouse.plans.nightly import LAYERS, run_nightly
from tallyhouse.quality.integrity import audit_foreign_key
from tallyhouse.sources.source import SourceFolder
from tallyhouse.sources.store import Store
from tallyhouse.staging.fact import FACT_DIMENSIONS
from tallyhouse.warehouse.members import DIMENSIONS, Dimension


def count_fact_key_violations(store: Store, layer: str) -> DataFrame:
    """Count orphan rows for each foreign key of a layer's fact table. Null keys are not violations."""
    fact_df = store.table(layer, "fact_sales").read()
    dimension_by_key = {
        f"{name}_key": name for name in FACT_DIMENSIONS
    } | dict.fromkeys(DATE_KEYS, "date")

    def audit_key(key: str, dimension_name: str) -> DataFrame:
        dimension_keys_df = (
            store.table(layer, f"dim_{dimension_name}")
            .read()
            .select(f"{dimension_name}_key")
            .distinct()
        )
        return audit_foreign_key(f"known_{key}", fact_df, col(key), dimension_keys_df)

    return union_by_name(
        audit_key(*pair) for pair in dimension_by_key.items()
    ).selectExpr(
        f"'{layer}' AS layer",
        "'fact_sales' AS table_name",
        "relation AS rule",
        "checked_rows",
        "orphan_rows AS violations",
    )


def count_scd2_violations(versions_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Count the versions that violate each SCD Type 2 rule."""
    natural_key = f"struct({', '.join(dimension.identity)})"
    member_window = f"(PARTITION BY {natural_key} ORDER BY version)"
    rules = {
        "gapless_versions": f"version = row_number() OVER {member_window}",
        "ends_where_next_starts": f"end_date <=> lead(start_date) OVER {member_window}",
        "only_last_is_current": f"is_current = int(lead(version) OVER {member_window} IS NULL)",
        "one_key_per_member": f"{dimension.key} = first({dimension.key}) OVER {member_window}",
        "one_member_per_key": f"{natural_key} <=> key_owner",
    }
    key_owners_df = versions_df.groupBy(dimension.key).agg(
        expr(f"min({natural_key}) AS key_owner")
    )
    checks_df = lookup(versions_df, key_owners_df, dimension.key).selectExpr(
        *to_select_exprs(rules)
    )
    stack_args = ", ".join(
        f"'{rule}', count(*), count_if({rule} IS NOT TRUE)" for rule in rules
    )
    violations_df = checks_df.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (rule, checked_rows, violations)"
    )
    return violations_df.selectExpr(
        "'warehouse' AS layer", f"'{dimension.table}' AS table_name", "*"
    )


def warehouse_integrity_audit(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count foreign key and SCD Type 2 violations; every count should be 0. An empty store is loaded first."""
    store = Store.at(spark, target_dir)
    if not store.warehouse("fact_sales").exists():
        run_nightly(SourceFolder(spark, source_dir), store)
    scd2_audits = [
        count_scd2_violations(store.warehouse(dim.table).read(), dim)
        for dim in DIMENSIONS.values()
    ]
    return union_by_name(
        [*(count_fact_key_violations(store, layer) for layer in LAYERS), *scd2_audits]
    )
