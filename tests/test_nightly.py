from collections import Counter
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import expr

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.addresses import ADDRESS
from tallyhouse.plans import nightly
from tallyhouse.plans.nightly import (
    LAYER_TABLES,
    LAYERS,
    nightly_refresh,
    stage_fact_sales,
    warehouse_fact_load,
)
from tallyhouse.quality.invariants import warehouse_integrity_audit
from tallyhouse.quality.reconciliation import fact_reconcile_totals
from tallyhouse.sources.source import SourceFolder
from tallyhouse.sources.store import Store
from tallyhouse.staging.fact import FACT_DIMENSIONS, LINE_KEY
from tallyhouse.warehouse import fact
from tallyhouse.warehouse.dimensions import current_members
from tallyhouse.warehouse.fact import publish_baseline
from tallyhouse.warehouse.members import DIMENSIONS
from tests.support import (
    assert_matches_sql,
    header,
    line,
    collect_multiset,
    stopping_at,
    write_source,
)


@pytest.fixture(scope="module")
def loaded(spark, sample_dir, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("night")))
    nightly_refresh(spark, sample_dir, store.root)
    return store


@pytest.fixture
def faulty_source(tmp_path) -> str:
    """Write five order lines: valid, unknown product, invalid customer and employee, no header, and no order date."""
    return write_source(
        tmp_path / "source",
        order_headers=[
            header(1),
            header(2, customer_id="NOBODY", employee_id=None),
            header(4, order_date=None),
        ],
        order_details=[line(1, 1), line(1, 99), line(2, 1), line(3, 1), line(4, 1)],
    )


@pytest.mark.parametrize("table", [name for name in LAYER_TABLES if name != "dim_date"])
def test_staging_surrogate_keys_are_consecutive_from_one(loaded, table):
    df = loaded.staging(table).read()
    assert sorted(key for (key,) in df.select(df.columns[0]).collect()) == list(
        range(1, df.count() + 1)
    )


@pytest.mark.parametrize("name", FACT_DIMENSIONS)
def test_staging_and_warehouse_foreign_keys_resolve_to_same_member(loaded, name):
    dimension = DIMENSIONS[name]

    def resolve_natural_keys(fact_df, dim_df):
        keys_df = fact_df.select(*LINE_KEY, "sales_key", dimension.key).toDF(
            "order", "item", "sales_key", dimension.key
        )
        return collect_multiset(
            keys_df.join(dim_df, dimension.key, "left"),
            "order",
            "item",
            "sales_key",
            *dimension.identity
        )

    staged_fact_df = (
        loaded.staging("fact_sales").read().filter("order_date_key IS NOT NULL")
    )
    staged_dim_df = loaded.staging(dimension.table).read()
    warehouse_keys = resolve_natural_keys(
        loaded.warehouse("fact_sales").read(), current_members(loaded, name)
    )
    assert warehouse_keys == resolve_natural_keys(
        staged_fact_df, dimension.identified(staged_dim_df)
    )
    if dimension.identity != ADDRESS:
        assert resolve_natural_keys(staged_fact_df, staged_dim_df) == collect_multiset(
            staged_fact_df, *LINE_KEY, "sales_key", *dimension.identity
        )


def test_layers_reconcile_after_nightly_refresh(spark, loaded, sample_dir):
    assert_matches_sql(
        fact_reconcile_totals(spark, sample_dir, loaded.root),
        sample_dir,
        "fact_reconcile_totals",
    )


def test_integrity_audit_passes_valid_load_and_reports_injected_faults(
    spark, loaded, sample_dir, store
):
    audit_df = warehouse_integrity_audit(spark, sample_dir, loaded.root)
    assert collect_multiset(audit_df, "checked_rows > 0", "violations") == Counter(
        {(True, 0): 44}
    )
    faults = {
        ("staging", "fact_sales"): {"product_key": "-product_key"},
        ("warehouse", "fact_sales"): {"shipped_date_key": "20250230"},
        ("warehouse", "dim_customer"): {"is_current": "1Y"},
        ("warehouse", "dim_employee"): {"version": "version * 2"},
        ("warehouse", "dim_product"): {"end_date": "start_date"},
        ("warehouse", "dim_supplier"): {"supplier_key": "supplier_key * 100 + version"},
        ("warehouse", "dim_category"): {"category_key": "1L"},
    }
    for table in product(LAYERS, LAYER_TABLES):
        corrupted_columns = {
            name: expr(sql) for name, sql in faults.get(table, {}).items()
        }
        store.table(*table).replace(
            loaded.table(*table).read().withColumns(corrupted_columns)
        )
    violations_df = warehouse_integrity_audit(spark, sample_dir, store.root).filter(
        "violations > 0"
    )
    assert sorted(collect_multiset(violations_df, "table_name", "rule")) == [
        ("dim_category", "one_member_per_key"),
        ("dim_customer", "only_last_is_current"),
        ("dim_employee", "gapless_versions"),
        ("dim_product", "ends_where_next_starts"),
        ("dim_supplier", "one_key_per_member"),
        ("fact_sales", "known_product_key"),
        ("fact_sales", "known_shipped_date_key"),
    ]


def test_reconciliation_detects_corruption_during_publish(spark, tmp_path, monkeypatch):
    as_baseline = fact.as_baseline
    monkeypatch.setattr(
        fact,
        "as_baseline",
        lambda df: as_baseline(df).withColumn("product_id", expr("1L")),
    )
    result_df = fact_reconcile_totals(
        spark, write_source(tmp_path, order_details=[line(1, 1), line(1, 2)])
    )
    assert list(
        collect_multiset(
            result_df.filter("NOT (staging_matches AND warehouse_matches)"), "metric"
        )
    ) == [("product_count",)]


def test_rejected_lines_are_quarantined_and_reported(spark, faulty_source, store):
    published_df = warehouse_fact_load(spark, faulty_source, store.root)
    assert list(collect_multiset(published_df, *LINE_KEY, "allocated_freight")) == [
        (1, 1, Decimal("5.00"))
    ]
    assert collect_multiset(store.quarantine("staging_fact").read()) == Counter(
        [
            (1, 99, "product", "99"),
            (2, 1, "customer", "NOBODY"),
            (2, 1, "employee", None),
            (3, 1, "header", "3"),
        ]
    )
    assert list(
        collect_multiset(store.quarantine("warehouse_fact").read(), *LINE_KEY)
    ) == [(4, 1)]
    report = store.staging("fact_sales").notes()["report"]
    metrics = (
        "row_count",
        "order_count",
        "product_count",
        "quarantined_lines",
        "lines_without_geography",
        "net_sales",
    )
    assert [report[name] for name in metrics] == [2, 2, 1, 3, 2, "12.00"]


def test_strict_mode_fails_instead_of_quarantining(spark, faulty_source, store):
    with pytest.raises(DataQualityError, match="3 lines fail a required lookup"):
        stage_fact_sales(spark, faulty_source, store.root, strict=True)
    assert not store.staging("fact_sales").exists()
    stage_fact_sales(spark, faulty_source, store.root)
    nightly.load_warehouse_dimensions(
        SourceFolder(spark, faulty_source), store, FACT_DIMENSIONS
    )
    with pytest.raises(DataQualityError, match="no order date"):
        publish_baseline(store, strict=True)
    assert not store.warehouse("fact_sales").exists()


def test_failed_validation_leaves_warehouse_fact_unchanged(
    spark, tmp_path, store, monkeypatch
):
    warehouse_fact_load(
        spark,
        write_source(tmp_path / "source", order_details=[line(1, 1), line(1, 2)]),
        store.root,
    )
    initial_manifest = store.warehouse("fact_sales").manifest()
    staging_table = store.staging("fact_sales")
    staged_df = staging_table.read()
    as_baseline = fact.as_baseline
    faults = {
        "row_count is 1 instead of 2": lambda df: df.filter("product_id = 1"),
        "allocated_freight is 0.00": lambda df: df.withColumn(
            "allocated_freight", df.discount_amount
        ),
        "net sales differ": lambda df: df.withColumn(
            "net_sales", df.net_sales + Decimal("0.01")
        ),
    }
    for message, fault in faults.items():
        monkeypatch.setattr(
            fact, "as_baseline", lambda df, fault=fault: fault(as_baseline(df))
        )
        with pytest.raises(DataQualityError, match=message):
            publish_baseline(store)
    staging_table.replace(staged_df.limit(0))
    with pytest.raises(DataQualityError, match="empty"):
        publish_baseline(store)
    assert store.warehouse("fact_sales").manifest() == initial_manifest


def test_interrupted_refresh_skips_downstream_tables_and_resumes_from_failure(
    spark, faulty_source, store
):
    with stopping_at(
        nightly,
        "merge_dimension",
        when=lambda source, store, name, after: name == "supplier",
    ):
        nightly_refresh(spark, faulty_source, store.root, run_id="first")
    missing_tables = {
        name for name in LAYER_TABLES if not store.warehouse(name).exists()
    }
    assert missing_tables == {"dim_supplier", "dim_product", "fact_sales"}

    staging_manifests = [store.staging(name).manifest() for name in LAYER_TABLES]
    resumed_df = nightly_refresh(spark, faulty_source, store.root, run_id="first")
    assert [
        store.staging(name).manifest() for name in LAYER_TABLES
    ] == staging_manifests
    assert_matches_sql(resumed_df, faulty_source, "nightly_refresh")

    with stopping_at(
        nightly,
        "reload_dimension",
        when=lambda source, store, name: name == "geography",
    ):
        nightly_refresh(spark, faulty_source, store.root, run_id="second")
    assert not store.staging("fact_sales").exists()
    assert store.staging("dim_customer").notes()["run_id"] == "first"
    assert collect_multiset(
        nightly_refresh(spark, faulty_source, store.root, run_id="second")
    ) == collect_multiset(resumed_df)
