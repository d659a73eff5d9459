"""Tests for jobs that run on a loaded store: late changes, quarantined lines, placeholders and snapshot capture."""

from collections import Counter

import pytest

from tallyhouse.changes.logs import AFTER_UPDATE, DELETE, INSERT
from tallyhouse.errors import DataQualityError
from tallyhouse.plans.capture import live_source_capture
from tallyhouse.repairs.quarantine import quarantine_replay
from tallyhouse.sources.schemas import LIVE_TABLES
from tallyhouse.sources.source import SourceFolder
from tallyhouse.sources.tables import PendingWrite
from tallyhouse.staging.fact import LINE_KEY
from tallyhouse.warehouse.fact import FactSnapshot
from tests.support import (
    change,
    customer,
    header,
    line,
    night,
    product,
    collect_multiset,
    stopping_at,
    write_source,
)


def test_quarantine_replay_interrupted_after_load_resumes_without_duplicates(
    spark, tmp_path, store
):
    source_path = write_source(
        tmp_path / "source",
        order_headers=[
            header(1),
            header(2, customer_id=" NEW "),
            header(4, order_date=None),
        ],
        order_details=[
            line(1, 1),
            line(1, 99),
            line(2, 1),
            line(3, 1),
            line(4, 1),
            line(5, 1),
            line(3, 2),
        ],
        cdc_orders=[change(1, INSERT, header(3)), change(2, DELETE, header(5))],
        cdc_order_details=[change(3, AFTER_UPDATE, line(3, 2))],
        cdc_customers=[change(4, INSERT, customer("NEW"))],
    )
    with stopping_at(
        PendingWrite,
        "publish",
        when=lambda pending_write, **metadata: "waiting" in metadata.get("report", {}),
    ):
        quarantine_replay(spark, source_path, store.root)
    resumed_df = quarantine_replay(spark, source_path, store.root)
    assert sorted(
        collect_multiset(resumed_df, *LINE_KEY, "status", "reason", "allocated_freight")
    ) == [
        (1, 99, "waiting", "product", None),
        (2, 1, "loaded", None, 10),
        (3, 1, "loaded", None, 5),
        (3, 2, "superseded", None, None),
        (4, 1, "waiting", "order_date", None),
        (5, 1, "deleted", None, None),
    ]
    resolved_df = (
        FactSnapshot.of(store)
        .rows()
        .filter("cdc_version = 1 AND product_key > 0 AND employee_key > 0")
    )
    assert collect_multiset(resolved_df, *LINE_KEY) == Counter(
        [(1, 1), (2, 1), (3, 1), (3, 2)]
    )
    quarantine = store.quarantine("staging_fact")
    assert collect_multiset(quarantine.read(), *LINE_KEY, "reason") == Counter(
        [(1, 99, "product"), (4, 1, "order_date")]
    )
    assert quarantine.notes()["report"] == {
        "waiting": 2,
        "loaded": 2,
        "superseded": 1,
        "deleted": 1,
    }


def test_live_capture_is_atomic_and_idempotent_and_rejects_backdating(
    spark, tmp_path, store
):
    source_path = write_source(
        tmp_path / "source", product_extracts=[product(1), product(2), product(3)]
    )
    live_path = write_source(
        tmp_path / "tonight",
        product_extracts=[product(1), product(2, reorder_level=5), product(9)],
    )
    for entity, table_name in LIVE_TABLES.items():
        SourceFolder(spark, live_path).extracts(entity).drop(
            "extracted_at"
        ).write.parquet(f"{source_path}/{table_name}.parquet")

    with pytest.raises(DataQualityError, match="would not be later"):
        live_source_capture(spark, source_path, store.root, extracted_at=str(night(0)))
    with stopping_at(PendingWrite, "publish"):
        live_source_capture(spark, source_path, store.root, extracted_at=str(night(1)))
    assert not store.raw("captured_extracts").exists()

    for _ in range(2):
        outcomes_df = live_source_capture(
            spark, source_path, store.root, extracted_at=str(night(1))
        )
        assert sorted(
            collect_multiset(
                outcomes_df.filter("dimension = 'product'").drop(
                    "dimension", "extracted_at"
                )
            )
        ) == [
            ("1", "unchanged", 1, night(0)),
            ("2", "changed", 2, night(1)),
            ("9", "new", 1, night(1)),
        ]
        assert (
            store.raw("captured_extracts").read().count(),
            store.warehouse("dim_product").read().count(),
        ) == (5, 5)
