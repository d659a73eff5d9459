from collections import Counter

import pytest
from tallyhouse.changes.logs import AFTER_UPDATE, DELETE, INSERT, LINE_LOG
from tallyhouse.changes.replicas import merge_log
from tallyhouse.sources.source import SourceFolder
from tests.support import change, line, lsn, collect_multiset, write_source


def collect_lsns(df) -> list[int]:
    return sorted(int(row.start_lsn, 16) for row in df.collect())


def test_replica_ignores_stale_out_of_order_changes(spark, tmp_path, store):
    batches = [
        [
            change(5, DELETE, line(1, 1)),
            change(6, AFTER_UPDATE, line(1, 2, quantity=6)),
        ],
        [
            change(2, AFTER_UPDATE, line(1, 1)),
            change(3, DELETE, line(1, 2)),
            change(4, INSERT, line(1, 3, quantity=4)),
        ],
    ]
    for batch_id, changes in enumerate(batches):
        source = SourceFolder(
            spark, write_source(tmp_path / str(batch_id), cdc_order_details=changes)
        )
        merged_df = merge_log(
            store.replica("lines"),
            source.table("order_details"),
            LINE_LOG,
            source.table(LINE_LOG.table),
        )
    assert collect_multiset(merged_df, "product_id", "quantity") == Counter(
        [(2, 6), (3, 4)]
    )
