"""Generate a small random source dataset with a high rate of edge cases.

All names, phone numbers and deliberately malformed strings are synthetic. Values are drawn from small pools to
produce conflicting duplicates of a change, multiple operations at one log position, and orphaned foreign keys.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tallyhouse.functions.addresses import ADDRESS
from tallyhouse.sources.schemas import (
    CATEGORY,
    CUSTOMER,
    EMPLOYEE,
    ORDER_HEADER,
    ORDER_LINE,
    PRODUCT,
    SUPPLIER,
)
from tests.support import LANDING_TIME, checkpoint, lsn, night

COMPOSED = "Caf\N{LATIN SMALL LETTER E WITH ACUTE}"
DECOMPOSED = "Cafe\N{COMBINING ACUTE ACCENT}"
TEXTS = [
    None,
    "",
    " ",
    "\t",
    "a",
    " a ",
    "A",
    "a||",
    "<NULL>",
    COMPOSED,
    f"{DECOMPOSED}\N{NO-BREAK SPACE}",
    "x" * 120,
]
CUSTOMER_IDS = [
    "A",
    "B",
    "C",
    "D",
    " A",
    "b",
    "",
    "\N{IDEOGRAPHIC SPACE}",
    COMPOSED,
    DECOMPOSED,
    "\N{GRINNING FACE}",
]
ADDRESSES = [
    ("Land", None, "Town", "1", "Main St"),
    ("Land ", "", " Town", "1", "Main St"),
    ("Land\t", " ", "Town", "1", "Main St"),
    ("Land", "North", COMPOSED, None, "Quay"),
    ("Land", "North", DECOMPOSED, None, "Quay"),
    (" ", None, " ", None, None),
    ("", None, "Town", "2", "Yard"),
    ("Isle", None, None, "3", "Lane"),
    (None, None, None, None, None),
]
TIMESTAMPS = [
    None,
    datetime(1989, 12, 31, 23, 59),
    datetime(1990, 1, 1),
    datetime(2024, 2, 29, 12),
    datetime(2025, 10, 5, 2, 15),
    night(-2),
    night(-2) - timedelta(microseconds=1),
    night(0),
    datetime(2030, 12, 31, 23, 59),
    datetime(2099, 1, 1),
]
VALUES_BY_COLUMN = {
    "order_id": range(-1, 12),
    "product_id": range(0, 7),
    "customer_id": CUSTOMER_IDS,
    "employee_id": [None, 99, *range(1, 9), *range(1, 9)],
    "reports_to": [None, 99, *range(1, 9)],
    "supplier_id": [None, 1, 2, 99],
    "category_id": [None, 1, 2, 3, 99],
    "ship_via": [None, 1, 2],
    "freight": [
        None,
        *map(Decimal, ["0", "10", "0.005", "7.0149", "-3.335", "99999999.9999"]),
    ],
    "unit_price": [*map(Decimal, ["0", "2.345", "1.25", "19.9949", "0.005"])],
    "quantity": [-3, 0, 1, 3, 7, 2_000_000_000],
    "discount": [*map(Decimal, ["0", "0.15", "0.333333", "1"])],
    "phone": [None, "n/a", "555-0100", "(555) 0100", "555 0199", "12345", "555-0142"],
    "discontinued": [None, True, False],
}
VALUES_BY_TYPE = {
    "string": TEXTS,
    "timestamp_ntz": TIMESTAMPS,
    "int": [None, 0, 5, 2_000_000_000],
    "decimal(10,2)": [None, Decimal("0"), Decimal("1.25"), Decimal("20")],
}
NON_NULL_COLUMNS = {
    "company_name",
    "last_name",
    "first_name",
    "product_name",
    "category_name",
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_value(name: str, dtype: str):
        value = rng.choice(
            VALUES_BY_TYPE[dtype]
            if dtype == "decimal(10,2)" or name not in VALUES_BY_COLUMN
            else VALUES_BY_COLUMN[name]
        )
        return "" if value is None and name in NON_NULL_COLUMNS else value

    def generate_row(columns: dict[str, str], **overrides) -> dict:
        values = {name: generate_value(name, dtype) for name, dtype in columns.items()}
        address = {
            prefix + name: text
            for name, text in zip(ADDRESS, rng.choice(ADDRESSES))
            for prefix in ("", "ship_")
        }
        if columns is ORDER_HEADER and rng.random() < 0.2:
            values["customer_id"] = rng.choice([None, "NEW", " NEW", "NEVER"])
        return (
            values
            | {name: text for name, text in address.items() if name in columns}
            | overrides
        )

    def maybe_mutate(row: dict, columns: dict[str, str]) -> dict:
        name = rng.choice(list(columns)[1:])
        return (
            row | {name: generate_value(name, columns[name])}
            if rng.random() < 0.6
            else row
        )

    def generate_extracts(columns: dict[str, str], ids) -> list[dict]:
        rows = []
        for member_id in ids:
            member = generate_row(columns, **{next(iter(columns)): member_id})
            for day_offset in range(-3, 1):
                member = maybe_mutate(member, columns)
                if rng.random() < 0.85:
                    rows.append(member | {"extracted_at": night(day_offset)})
        return rows

    def generate_cdc_log(columns: dict[str, str], num_transactions: int) -> list[dict]:
        rows = []
        for position, seq in rng.sample(
            [(p, s) for p in range(1, 60) for s in (1, 2, 3)], num_transactions
        ):
            row_image = generate_row(columns)
            if columns is CUSTOMER and rng.random() < 0.1:
                row_image["customer_id"] = "NEW"
            for operation in rng.choice(
                [
                    (1,),
                    (2,),
                    (2,),
                    (4,),
                    (3,),
                    (3, 4),
                    (3, 4),
                    (1, 2),
                    (2, 4),
                    (1, 2, 4),
                ]
            ):
                minute = position * 3 + rng.choice([0, 0, 0, 60, 200])
                for delivery in range(rng.choice([1, 1, 2, 3])):
                    row_image = (
                        generate_row(columns)
                        if rng.random() < 0.1
                        else maybe_mutate(row_image, columns)
                    )
                    change_key = {
                        "start_lsn": lsn(position),
                        "seq_val": lsn(seq),
                        "operation": operation,
                    }
                    change = (
                        change_key
                        | row_image
                        | {
                            "processed_at": LANDING_TIME
                            + timedelta(minutes=minute + 30 * delivery)
                        }
                    )
                    rows.extend([change] * rng.choice([1, 1, 2]))
        rng.shuffle(rows)
        return rows

    line_keys = [
        (order_id, product_id)
        for order_id in range(0, 9)
        for product_id in range(0, 6)
        if rng.random() < 0.8
    ]
    return {
        "order_headers": [
            generate_row(ORDER_HEADER, order_id=order_id) for order_id in range(-1, 8)
        ],
        "order_details": [
            generate_row(ORDER_LINE, order_id=order_id, product_id=product_id)
            for order_id, product_id in line_keys
        ],
        "customer_extracts": generate_extracts(CUSTOMER, CUSTOMER_IDS),
        "supplier_extracts": generate_extracts(SUPPLIER, range(1, 5)),
        "employee_extracts": generate_extracts(EMPLOYEE, range(1, 9)),
        "product_extracts": generate_extracts(PRODUCT, range(0, 5)),
        "category_extracts": generate_extracts(CATEGORY, range(1, 4)),
        "cdc_orders": [
            change
            for change in generate_cdc_log(ORDER_HEADER, 60)
            if change["order_id"] not in (3, 11)
        ],
        "cdc_order_details": generate_cdc_log(ORDER_LINE, 170),
        "cdc_customers": generate_cdc_log(CUSTOMER, 70),
        "cdc_state": [
            {
                "source_table": table,
                "capture_instance": "capture",
                "last_processed_lsn": last_lsn,
            }
            for table, last_lsn in [
                ("Orders", bytes(10)),
                ("Order Details", bytes.fromhex(lsn(30))),
                ("Customers", None),
            ]
        ],
        "cdc_checkpoints": [
            checkpoint("apply", "Orders", 40, written=night(-1)),
            checkpoint("apply", "Orders", 9, seq=2),
            checkpoint("apply", "Order Details", 3),
            checkpoint("apply", "Order Details", 5, seq=2),
            checkpoint("clean", "Orders", 20, seq=2),
            checkpoint("clean", "Order Details", 99),
        ],
    }
