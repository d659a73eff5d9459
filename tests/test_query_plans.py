"""Physical plan checks that catch performance regressions not visible on small datasets."""

import re
from dataclasses import replace

import pytest

from tallyhouse.catalogue import jobs
from tallyhouse.models.recommendations import compute_recommendations
from tallyhouse.sources.sales import line_sales
from tallyhouse.sources.source import SourceFolder
from tests.support import (
    night,
    get_executed_plan,
    product,
    collect_multiset,
    settings,
    write_source,
)


def sum_scan_metric(df, metric_name: str) -> int:
    """Execute the DataFrame and sum the given metric across its file scans."""

    def sum_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply(metric_name).value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        return sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def test_dashboard_query_prunes_unused_header_columns(spark, sample_dir):
    assert "struct<order_id:bigint,ship_country:string>" in get_executed_plan(
        jobs()["dash_sales_by_country"](spark, sample_dir)
    )


def test_partition_pruning_skips_older_extracts(spark, tmp_path):
    extracts = [
        *(product(product_id, night(-1)) for product_id in range(50)),
        product(1),
        product(2),
    ]
    unpartitioned = SourceFolder(
        spark, write_source(tmp_path / "flat", product_extracts=extracts)
    )
    unpartitioned.extracts("product").write.partitionBy("extracted_at").parquet(
        str(tmp_path / "product_extracts.parquet")
    )
    source = SourceFolder(spark, str(tmp_path))
    source.verify("product_extracts")
    assert source.nights("product") == {night(-1), night(0)}
    assert sum_scan_metric(source.newest_extract("product"), "numOutputRows") == 2
    assert (
        sum_scan_metric(
            source.nights_from(night(0)).extracts("product"), "numOutputRows"
        )
        == 2
    )


def test_fetch_by_key_prunes_partitions(spark, store):
    table = replace(store.report("numbers"), partition="id div 10")
    table.replace(spark.range(100))
    assert (
        sum_scan_metric(
            table.fetch(spark.range(38, 42), table.manifest()), "numOutputRows"
        )
        == 20
    )


def test_recommendations_apply_top_ten_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        compute_recommendations(line_sales(SourceFolder(spark, sample_dir)))
    )
    assert re.search(r"WindowGroupLimit .*10, Partial", plan)
