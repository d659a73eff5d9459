import random
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallyhouse.errors import DataQualityError
from tallyhouse.operators import joins
from tallyhouse.quality.integrity import column_contract_audit
from tallyhouse.reports import baskets
from tallyhouse.reports.baskets import product_basket_rules
from tallyhouse.reports.sketches import (
    HOT_KEY_COLUMNS,
    approx_fact_profile,
    approx_hot_keys,
    approx_order_value_quantiles,
    estimate_months,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    run_duckdb_query,
    assert_matches_sql,
    line,
    collect_multiset,
    write_source,
)


@pytest.fixture(params=["typical", "awkward"])
def source_dir(request, tmp_path, large_sample_dir):
    return (
        large_sample_dir
        if request.param == "typical"
        else write_source(tmp_path / "source", **generate_edge_case_tables(2))
    )


def test_probe_plan_selects_subset_of_equal_sized_large_baskets(spark):
    items_df = spark.range(200 * 20).selectExpr(
        "id div 20 AS order_id", "id % 20 AS product_id"
    )
    probe_plan_df = baskets._build_probe_plan(
        baskets._frequent_items(items_df, 5), least_orders=5, least_percent=10
    )
    assert collect_multiset(probe_plan_df, "baskets", "needed", "probed_baskets") == {
        (200, 20, 16): 20
    }


@pytest.mark.parametrize("small_basket", [1, 4, 100])
def test_basket_rules_are_exact_regardless_of_small_basket_threshold(
    spark, tmp_path, monkeypatch, small_basket
):
    monkeypatch.setattr(baskets, "SMALL_BASKET", small_basket)
    monkeypatch.setattr(joins, "LANE_ROWS", 8)
    rng = random.Random(4)
    basket_sizes = [60] * 3 + [20] * 12 + [6] * 60 + [2] * 150
    basket_items = [{0, *rng.sample(range(70), size)} for size in basket_sizes]
    lines = [
        line(order_id, item, quantity=rng.randrange(10))
        for order_id, items in enumerate(basket_items)
        for item in items
    ]
    source_path = write_source(tmp_path, order_details=lines)
    assert_matches_sql(
        product_basket_rules(spark, source_path), source_path, "product_basket_rules"
    )


def test_column_audit_fails_on_missing_columns_and_type_mismatches(spark, tmp_path):
    source_path = write_source(tmp_path)
    (parquet_file,) = Path(source_path, "category_extracts.parquet").iterdir()
    pq.write_table(
        pa.table({"category_id": ["1"], "category_name": ["Tea"]}), parquet_file
    )
    with pytest.raises(
        DataQualityError,
        match="category_id is string, not bigint; description is missing",
    ):
        column_contract_audit(spark, source_path)


def test_approx_distinct_counts_are_within_tolerance_for_months_and_ranges(
    spark, source_dir, store
):
    exact_sql = """SELECT period, count(*), count(DISTINCT order_id), count(DISTINCT product_id),
                      count(DISTINCT nullif(customer_id, ''))
               FROM sold_lines, unnest([coalesce(strftime(order_date, '%Y-%m'), 'undated'), 'all',
                                        if(year(order_date) BETWEEN 2024 AND 2030, 'range', NULL)]) AS periods(period)
               WHERE period IS NOT NULL GROUP BY period"""
    actual = {
        period: counts
        for period, *counts in approx_fact_profile(
            spark, source_dir, store.root
        ).collect()
    }
    actual["range"] = estimate_months(
        store.report("monthly_sketches").read(), "2024-01", "2030-12"
    ).first()
    for period, expected_line_count, *distinct_counts in run_duckdb_query(
        source_dir, exact_sql
    ):
        line_count, *estimates = actual.pop(period)
        assert (line_count, estimates) == (
            expected_line_count,
            pytest.approx(distinct_counts, rel=0.03, abs=1),
        )
    assert not actual


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, source_dir):
    orders_sql = (
        "SELECT country, sum(net) AS value FROM sold_lines GROUP BY country, order_id"
    )
    values = dict(
        run_duckdb_query(
            source_dir,
            f"SELECT country, list(value ORDER BY value) FROM ({orders_sql}) GROUP BY country",
        )
    )
    quantiles = approx_order_value_quantiles(spark, source_dir).collect()
    assert len(quantiles) == 5 * len(values)
    for country, percentile, count, value in quantiles:
        lower_rank = bisect_left(values[country], value)
        upper_rank = bisect_right(values[country], value)
        assert count == len(values[country]) and lower_rank < upper_rank
        assert (
            lower_rank <= (percentile + 1) / 100 * count
            and upper_rank >= (percentile - 1) / 100 * count
        )


def test_hot_keys_are_keys_with_at_least_one_percent_of_rows(spark, source_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{table}', {column}::VARCHAR AS id, sum(count(*)) OVER () AS n, count(*) FROM {table}
            GROUP BY id QUALIFY id IS NOT NULL AND count(*) * 100 >= n"""
        for table, column in HOT_KEY_COLUMNS.items()
    )
    assert collect_multiset(approx_hot_keys(spark, source_dir)) == Counter(
        run_duckdb_query(source_dir, exact_sql)
    )
