import pytest
from tallyhouse.changes.logs import AFTER_UPDATE, BEFORE_UPDATE, DELETE, INSERT
from tallyhouse.changes.sequence import cdc_pending_changes
from tallyhouse.errors import MissingStateError
from tallyhouse.functions.dates import utc_now
from tests.support import (
    change,
    checkpoint,
    header,
    line,
    lsn,
    collect_multiset,
    write_source,
)

# CDC events for order 10: inserts, updates, a line delete and reinsert, the order delete, then an update after it.
HEADER_CHANGES = [
    change(1, INSERT, header(10)),
    change(5, AFTER_UPDATE, header(10)),
    change(10, DELETE, header(10)),
    change(12, AFTER_UPDATE, header(10)),
]
LINE_CHANGES = [
    change(2, INSERT, line(10, 1, "2", 3)),
    change(3, INSERT, line(10, 2, "5", 1, "0.1")),
    change(4, INSERT, line(10, 3, "1.25", 3, "0.15")),
    change(6, BEFORE_UPDATE, line(10, 1, "2", 3)),
    change(6, AFTER_UPDATE, line(10, 1, "2", 4)),
    change(7, DELETE, line(10, 2)),
    change(8, DELETE, line(10, 2)),
    change(9, INSERT, line(10, 2, "5", 2)),
]
EXPECTED_VERSIONS = [
    "2: line 1 I1 net 6.00 freight 10.00",
    "3: line 2 I1 net 4.50 freight 5.00",
    "4: line 3 I1 net 3.19 freight 3.33",
    "5: line 1 U2 net 6.00 freight 3.33",
    "5: line 2 U2 net 4.50 freight 3.33",
    "5: line 3 U2 net 3.19 freight 3.33",
    "6: line 1 U3 net 8.00 freight 3.33",
    "7: line 2 D3 net 4.50 freight 3.33",
    "9: line 2 I4 net 10.00 freight 3.33",
    "10: line 1 D4 net 8.00 freight 3.33",
    "10: line 2 D5 net 10.00 freight 3.33",
    "10: line 3 D3 net 3.19 freight 3.33",
]


def format_versions(fact_df) -> list[str]:
    return [
        f"{int(row.start_lsn, 16)}: line {row.product_id} {row.cdc_operation}{row.cdc_version}"
        f" net {row.net_sales} freight {row.allocated_freight}"
        for row in fact_df.filter("source_table IS NOT NULL")
        .orderBy("start_lsn", "product_id", "cdc_version")
        .collect()
    ]


@pytest.fixture
def story(tmp_path) -> str:
    return write_source(
        tmp_path / "source", cdc_orders=HEADER_CHANGES, cdc_order_details=LINE_CHANGES
    )


@pytest.mark.parametrize("job", [cdc_pending_changes])
def test_job_fails_on_missing_checkpoint(spark, tmp_path, job):
    with pytest.raises(MissingStateError, match="Order Details"):
        job(
            spark,
            write_source(tmp_path, cdc_checkpoints=[checkpoint("apply", "Orders", 0)]),
        )
