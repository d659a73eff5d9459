import hashlib
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.addresses import ADDRESS
from tallyhouse.functions.text import normalized
from tallyhouse.sources.source import SourceFolder
from tallyhouse.sources.tables import PendingWrite
from tallyhouse.staging.dimensions import stage_dim_customer, stage_dim_geography
from tallyhouse.warehouse.dimension_reports import customer_geography_fingerprints
from tallyhouse.warehouse.dimensions import (
    merge_dimension,
    scd2_dim_customer,
    scd2_dim_geography,
    scd2_dim_product,
)
from tallyhouse.warehouse.geography import customer_geography_lookup
from tallyhouse.warehouse.members import DIMENSIONS
from tests.awkward import COMPOSED, DECOMPOSED, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    customer,
    append_file,
    header,
    night,
    product,
    collect_multiset,
    stopping_at,
    write_source,
)


def test_staging_reload_resets_surrogate_keys_and_reports_row_count(
    spark, tmp_path, store
):
    source_dir = write_source(
        tmp_path / "source",
        customer_extracts=[customer(customer_id) for customer_id in "ABC"],
    )
    assert set(
        collect_multiset(
            stage_dim_customer(spark, source_dir, store.root), "customer_key"
        )
    ) == {(1,), (2,), (3,)}
    append_file(source_dir, "customer_extracts", [customer("D", night(1))])
    assert list(
        collect_multiset(
            stage_dim_customer(spark, source_dir, store.root),
            "customer_key",
            "customer_id",
        )
    ) == [(1, "D")]
    assert store.staging("dim_customer").notes()["report"] == {"row_count": 1}


@pytest.mark.parametrize(
    ("name", "before", "after", "outcome"),
    [
        ("category", {"description": None}, {"description": ""}, "changed"),
        ("category", {"description": None}, {"description": "<NULL>"}, "changed"),
        ("category", {"description": "a"}, {"description": " a "}, "unchanged"),
        ("category", {"description": "a"}, {"description": "a\t"}, "changed"),
        (
            "supplier",
            {"city": "a||b", "region": "c"},
            {"city": "a", "region": "b||c"},
            "changed",
        ),
        ("supplier", {"city": COMPOSED}, {"city": DECOMPOSED}, "changed"),
        ("customer", {"city": COMPOSED}, {"city": f"{DECOMPOSED}\t"}, "unchanged"),
        ("employee", {"region": None}, {"region": ""}, "unchanged"),
        (
            "employee",
            {"hire_date": datetime(2020, 1, 1)},
            {"hire_date": datetime(2020, 1, 1, 9)},
            "unchanged",
        ),
        ("product", {"discontinued": None}, {"discontinued": False}, "unchanged"),
        ("product", {"units_in_stock": None}, {"units_in_stock": 0}, "changed"),
    ],
)
def test_change_detection_rules(spark, tmp_path, name, before, after, outcome):
    natural_key = {f"{name}_id": "A" if name == "customer" else 1}
    extracts = [
        natural_key | values | {"extracted_at": night(offset)}
        for offset, values in enumerate([before, after])
    ]
    source = SourceFolder(
        spark, write_source(tmp_path, **{f"{name}_extracts": extracts})
    )
    compared_df = DIMENSIONS[name].compare(DIMENSIONS[name].loads(source))
    assert collect_multiset(compared_df, "outcome") == Counter([("new",), (outcome,)])


def test_incremental_loads_match_full_load_with_stable_surrogate_keys(
    spark, tmp_path, store
):
    tables = generate_edge_case_tables(seed=2)
    extracts = {
        name: rows for name, rows in tables.items() if name.endswith("_extracts")
    }
    source_dir = write_source(
        tmp_path / "source", order_headers=[], **dict.fromkeys(extracts, [])
    )
    key_mappings = {name: set() for name in DIMENSIONS}
    for extract_times in ([night(-3)], [night(-2), night(-1)], [night(0)]):
        for table, rows in extracts.items():
            append_file(
                source_dir,
                table,
                [row for row in rows if row["extracted_at"] in extract_times],
            )
        if night(0) in extract_times:
            append_file(source_dir, "order_headers", tables["order_headers"])
        for name, dimension in DIMENSIONS.items():
            loads = merge_dimension(SourceFolder(spark, source_dir), store, name)
            assert [load["extracted_at"] for load in loads] == extract_times
            key_mappings[name] |= set(
                collect_multiset(
                    store.warehouse(dimension.table).read(),
                    dimension.key,
                    *dimension.identity,
                )
            )

    for name, dimension in DIMENSIONS.items():
        generated_key_columns = (
            dimension.key,
            "geography_key",
            "geography_alternate_key",
        )
        assert_matches_sql(
            store.warehouse(dimension.table).read(),
            source_dir,
            f"{name}_versions",
            generated_key_columns,
        )
        natural_keys = {mapping[1:] for mapping in key_mappings[name]}
        assert sorted(mapping[0] for mapping in key_mappings[name]) == list(
            range(1, len(natural_keys) + 1)
        )


def test_unchanged_extract_is_compared_once_without_rewriting_data(
    spark, tmp_path, store
):
    source = SourceFolder(
        spark,
        write_source(tmp_path / "source", product_extracts=[product(1), product(2)]),
    )
    merge_dimension(source, store, "product")
    initial_manifest = store.warehouse("dim_product").manifest()
    assert [
        load["unchanged_rows"] for load in merge_dimension(source, store, "product")
    ] == [2]
    assert store.warehouse("dim_product").manifest() == initial_manifest
    for extracted_at in (night(1), night(2)):
        append_file(source.folder, "product_extracts", [product(1, extracted_at)])
        loads = merge_dimension(source, store, "product")
        assert [(load["extracted_at"], load["unchanged_rows"]) for load in loads] == [
            (extracted_at, 1)
        ]
    assert store.warehouse("dim_product").manifest().folders == initial_manifest.folders


def test_late_extract_fails_customer_merge_but_loads_into_geography(
    spark, tmp_path, store
):
    source_dir = write_source(
        tmp_path / "source", customer_extracts=[customer("A", night(2), city="Old")]
    )
    initial_rows = collect_multiset(scd2_dim_customer(spark, source_dir, store.root))
    append_file(
        source_dir,
        "customer_extracts",
        [customer("A", night(1), city="Old"), customer("B", night(1), city="New")],
    )
    with pytest.raises(
        DataQualityError, match=f"dim_customer .* extracts of {night(1)} come too late"
    ):
        scd2_dim_customer(spark, source_dir, store.root)
    assert collect_multiset(store.warehouse("dim_customer").read()) == initial_rows
    assert collect_multiset(
        scd2_dim_geography(spark, source_dir, store.root), "city"
    ) == Counter([(None,), ("Old",), ("New",)])


def test_interrupted_merge_leaves_one_current_version(spark, tmp_path, store):
    source_dir = write_source(tmp_path / "source", product_extracts=[product(1)])
    scd2_dim_product(spark, source_dir, store.root)
    append_file(
        source_dir, "product_extracts", [product(1, night(1), units_in_stock=4)]
    )
    with stopping_at(PendingWrite, "publish"):
        scd2_dim_product(spark, source_dir, store.root)
    assert list(
        collect_multiset(store.warehouse("dim_product").read(), "version", "is_current")
    ) == [(1, 1)]
    resumed_df = scd2_dim_product(spark, source_dir, store.root)
    assert collect_multiset(resumed_df, "version", "is_current", "end_date") == Counter(
        [(1, 0, night(1)), (2, 1, None)]
    )


def test_geography_reload_inserts_only_new_ship_addresses(spark, tmp_path, store):
    source_dir = write_source(
        tmp_path / "source", order_headers=[header(1, ship_country="Land")]
    )
    initial_rows = collect_multiset(scd2_dim_geography(spark, source_dir, store.root))
    append_file(
        source_dir,
        "order_headers",
        [header(2, ship_country=" Land "), header(3, ship_country="Isle")],
    )
    ((key, alternate_key, country, *_),) = (
        collect_multiset(scd2_dim_geography(spark, source_dir, store.root))
        - initial_rows
    )
    assert (key, alternate_key, country) == (
        3,
        hashlib.sha256(b"3").hexdigest(),
        "Isle",
    )


def test_customer_geography_key_references_matching_address(spark, tmp_path, store):
    customers_df = scd2_dim_customer(
        spark,
        write_source(tmp_path / "source", **generate_edge_case_tables(seed=3)),
        store.root,
    )
    geography_df = normalized(store.warehouse("dim_geography").read(), *ADDRESS)
    assert set(collect_multiset(customers_df, "geography_key", *ADDRESS)) <= set(
        collect_multiset(geography_df, "geography_key", *ADDRESS)
    )
    report = store.warehouse("dim_customer").notes()["report"]
    assert (report["with_geography"], report["without_geography"]) == (
        customers_df.filter("is_current = 1").count(),
        0,
    )


def test_fingerprints_match_hashes_of_stored_values(spark, tmp_path, store):
    def compute_fingerprint(row, columns) -> str:
        values = ("<NULL>" if row[name] is None else str(row[name]) for name in columns)
        return hashlib.sha256("||".join(values).encode()).hexdigest()

    actual_df = customer_geography_fingerprints(
        spark,
        write_source(tmp_path / "source", **generate_edge_case_tables(3)),
        store.root,
    )
    output_columns = ("version", *ADDRESS, "geography_key")
    contact_columns = ("company_name", "contact_name", "contact_title")
    expected = [
        (
            "geography",
            None,
            *(row[name] for name in output_columns),
            compute_fingerprint(row, ADDRESS),
            None,
        )
        for row in store.warehouse("dim_geography").read().collect()
    ]
    for row in store.warehouse("dim_customer").read().collect():
        customer_hash = compute_fingerprint(
            row, ("geography_key", *contact_columns, "phone", "fax")
        )
        expected.append(
            (
                "customer",
                row.customer_id,
                *(row[name] for name in output_columns),
                None,
                customer_hash,
            )
        )
    assert ADDRESS == ("country", "region", "city", "postal_code", "address")
    assert collect_multiset(actual_df) == Counter(expected)


def test_customer_geography_lookup_returns_lowest_matching_staging_key(
    spark, sample_dir
):
    geography_df = normalized(stage_dim_geography(spark, sample_dir), *ADDRESS)
    expected_matches = collect_multiset(
        geography_df.groupBy(*ADDRESS)
        .agg(F.min("geography_key"), count("*"))
        .drop(*ADDRESS)
    )
    matches = set(
        collect_multiset(
            customer_geography_lookup(spark, sample_dir),
            "geography_key",
            "matching_rows",
        )
    )
    assert matches - set(expected_matches) == {(0, 0)}
