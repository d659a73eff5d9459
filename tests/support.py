"""Helpers for building small source datasets and comparing results against reference SQL."""

from __future__ import annotations

import os
import time
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.changes.logs import ALL_LOGS
from tallyhouse.expected_sql import expected_sql, prepend_dependencies
from tallyhouse.sources.schemas import TABLES

EXTRACT_TIME = datetime(2025, 12, 31, 22)
LANDING_TIME = datetime(2026, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,4)": pa.decimal128(12, 4),
    "decimal(10,6)": pa.decimal128(10, 6),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def night(offset_days: int) -> datetime:
    """Return the nightly extract timestamp `offset_days` days after EXTRACT_TIME."""
    return EXTRACT_TIME + timedelta(days=offset_days)


def lsn(position: int) -> str:
    return f"{position:020x}"


def header(order_id: int, freight: str | None = "10", **values) -> dict:
    defaults = {
        "customer_id": "ACME",
        "employee_id": 1,
        "order_date": datetime(2025, 3, 4),
    }
    return {
        "order_id": order_id,
        "freight": freight and Decimal(freight),
        **defaults,
        **values,
    }


def line(
    order_id: int,
    product_id: int,
    price: str = "2",
    quantity: int = 3,
    discount: str = "0",
) -> dict:
    values = (order_id, product_id, Decimal(price), quantity, Decimal(discount))
    return dict(zip(TABLES["order_details"], values))


def change(
    position: int, operation: int, row: dict, landed_minute: int | None = None
) -> dict:
    """Build a CDC record in its own transaction. By default, records arrive in LSN order."""
    processed_at = LANDING_TIME + timedelta(
        minutes=position if landed_minute is None else landed_minute
    )
    return {
        "start_lsn": lsn(position),
        "seq_val": lsn(1),
        "operation": operation,
        **row,
        "processed_at": processed_at,
    }


def checkpoint(
    stage: str,
    source_table: str,
    position: int,
    seq: int = 1,
    written: datetime = EXTRACT_TIME,
) -> dict:
    return dict(
        zip(
            TABLES["cdc_checkpoints"],
            (stage, source_table, lsn(position), lsn(seq), written),
        )
    )


def customer(
    customer_id: str = "ACME", extracted_at: datetime = EXTRACT_TIME, **values
) -> dict:
    return {
        "customer_id": customer_id,
        "company_name": "A firm",
        "extracted_at": extracted_at,
        **values,
    }


def employee(
    employee_id: int = 1, extracted_at: datetime = EXTRACT_TIME, **values
) -> dict:
    names = {"last_name": "Last", "first_name": "First"}
    return {"employee_id": employee_id, **names, "extracted_at": extracted_at, **values}


def product(product_id: int, extracted_at: datetime = EXTRACT_TIME, **values) -> dict:
    return {
        "product_id": product_id,
        "product_name": f"Product {product_id}",
        "extracted_at": extracted_at,
        **values,
    }


STANDARD_TABLES = {
    "customer_extracts": [customer()],
    "employee_extracts": [employee()],
    "product_extracts": [product(product_id) for product_id in range(1, 5)],
    "order_headers": [header(1)],
    "order_details": [line(1, 1)],
    "cdc_state": [
        {"source_table": log.source_table, "capture_instance": log.table}
        for log in ALL_LOGS
    ],
    "cdc_checkpoints": [
        checkpoint("apply", "Orders", 0),
        checkpoint("apply", "Order Details", 0),
    ],
}


def append_file(folder: str, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table. Modification times increase so streams read the files in write order."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in TABLES[table].items()]
    )
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_file = table_dir / "_unfinished"
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_file)
    os.utime(temp_file, (time.time() + file_index,) * 2)
    temp_file.rename(table_dir / f"part-{file_index}.parquet")


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write the source tables and return the folder path. Omitted tables use STANDARD_TABLES or are left empty."""
    for name in TABLES:
        append_file(str(folder), name, (STANDARD_TABLES | tables).get(name, []))
    return str(folder)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(folder, f"{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_duckdb_query(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the source tables and the library's reference SQL statements."""
    return connect(folder).sql(prepend_dependencies(query)).fetchall()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows) -> Counter:
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def collect_multiset(df, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of rows, optionally selecting the given column expressions."""
    return to_multiset((df.selectExpr(*columns) if columns else df).collect())


def assert_matches_sql(
    df, folder: str, statement_name: str, ignore_columns: tuple[str, ...] = ()
) -> None:
    expected = connect(folder).sql(expected_sql(statement_name))
    df = df.drop(*ignore_columns)
    assert df.columns == expected.columns
    actual_rows = collect_multiset(df)
    expected_rows = to_multiset(expected.fetchall())
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


@contextmanager
def stopping_at(owner, name: str, when=lambda *args, **kwargs: True):
    """Simulate a crash on the first call to `owner.name` that satisfies `when`, and assert that the block raises."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise RuntimeError("stopped for the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
