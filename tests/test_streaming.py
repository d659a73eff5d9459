"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest

from tallyhouse.changes.logs import INSERT
from tallyhouse.streaming.logs import stream_cdc_clean, stream_cdc_landing
from tallyhouse.streaming.products import stream_scd2_product
from tests.support import (
    assert_matches_sql,
    change,
    append_file,
    line,
    night,
    product,
    collect_multiset,
    write_source,
)

LOGS = ("cdc_orders", "cdc_order_details", "cdc_customers")


def test_micro_batch_rewrites_arrival_counts_only_for_affected_months(
    spark, tmp_path, store
):
    source_path = write_source(
        tmp_path / "source", cdc_order_details=[change(1, INSERT, line(1, 2))]
    )
    stream_cdc_landing(spark, source_path, store.root)
    counts_table = store.report("arrival_counts")
    initial_folders = set(counts_table.manifest().folders)
    append_file(
        source_path,
        "cdc_order_details",
        [change(2, INSERT, line(1, 3), landed_minute=60 * 24 * 40)],
    )
    assert_matches_sql(
        stream_cdc_landing(spark, source_path, store.root),
        source_path,
        "stream_cdc_landing",
    )
    assert initial_folders and initial_folders < set(counts_table.manifest().folders)


def test_late_arriving_extract_splits_scd2_version(spark, tmp_path, store):
    source_path = write_source(
        tmp_path / "source",
        product_extracts=[product(1, night(0)), product(1, night(2))],
    )
    assert stream_scd2_product(spark, source_path, store.root).count() == 1
    append_file(
        source_path, "product_extracts", [product(1, night(1), units_in_stock=9)]
    )
    history = collect_multiset(
        stream_scd2_product(spark, source_path, store.root),
        "version",
        "start_date",
        "end_date",
        "is_current",
    )
    assert history == Counter(
        [(1, night(0), night(1), 0), (2, night(1), night(2), 0), (3, night(2), None, 1)]
    )


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path, store
):
    source_path = write_source(
        tmp_path / "source", cdc_order_details=[change(1, INSERT, line(1, 2))]
    )
    clean_table = store.clean("cdc_order_details")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_cdc_clean, spark, source_path, store.root, every="100 milliseconds"
        )
        while not (clean_table.exists() or future.done()):
            time.sleep(0.1)
        append_file(source_path, "cdc_order_details", [change(2, INSERT, line(1, 3))])
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert future.result().count() == 2
