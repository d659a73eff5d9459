"""Schemas for all source tables, with columns in table order."""

from __future__ import annotations


def _text(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "string")


_ADDRESS_FIELDS = _text("address", "city", "region", "postal_code", "country")
_COMPANY_FIELDS = {
    **_text("company_name", "contact_name", "contact_title"),
    **_ADDRESS_FIELDS,
    **_text("phone", "fax"),
}

ORDER_HEADER = {
    "order_id": "bigint",
    "customer_id": "string",
    "employee_id": "bigint",
    "order_date": "timestamp_ntz",
    "required_date": "timestamp_ntz",
    "shipped_date": "timestamp_ntz",
    "ship_via": "bigint",
    "freight": "decimal(12,4)",
    **_text(
        "ship_name",
        "ship_address",
        "ship_city",
        "ship_region",
        "ship_postal_code",
        "ship_country",
    ),
}
ORDER_LINE = {
    "order_id": "bigint",
    "product_id": "bigint",
    "unit_price": "decimal(12,4)",
    "quantity": "int",
    "discount": "decimal(10,6)",
}
CUSTOMER = {"customer_id": "string", **_COMPANY_FIELDS}
SUPPLIER = {"supplier_id": "bigint", **_COMPANY_FIELDS, "home_page": "string"}
EMPLOYEE = {
    "employee_id": "bigint",
    **_text("last_name", "first_name", "title", "title_of_courtesy"),
    "birth_date": "timestamp_ntz",
    "hire_date": "timestamp_ntz",
    **_ADDRESS_FIELDS,
    **_text("home_phone", "phone_extension"),
    "reports_to": "bigint",
}
PRODUCT = {
    "product_id": "bigint",
    "product_name": "string",
    "supplier_id": "bigint",
    "category_id": "bigint",
    "quantity_per_unit": "string",
    "unit_price": "decimal(10,2)",
    "units_in_stock": "int",
    "units_on_order": "int",
    "reorder_level": "int",
    "discontinued": "boolean",
}
CATEGORY = {"category_id": "bigint", **_text("category_name", "description")}


def _extract_schema(columns: dict[str, str]) -> dict[str, str]:
    return {**columns, "extracted_at": "timestamp_ntz"}


def _cdc_log_schema(columns: dict[str, str]) -> dict[str, str]:
    return {
        **_text("start_lsn", "seq_val"),
        "operation": "int",
        **columns,
        "processed_at": "timestamp_ntz",
    }


TABLES = {
    "order_headers": ORDER_HEADER,
    "order_details": ORDER_LINE,
    "customer_extracts": _extract_schema(CUSTOMER),
    "supplier_extracts": _extract_schema(SUPPLIER),
    "employee_extracts": _extract_schema(EMPLOYEE),
    "product_extracts": _extract_schema(PRODUCT),
    "category_extracts": _extract_schema(CATEGORY),
    "cdc_orders": _cdc_log_schema(ORDER_HEADER),
    "cdc_order_details": _cdc_log_schema(ORDER_LINE),
    "cdc_customers": _cdc_log_schema(CUSTOMER),
    "cdc_state": {
        **_text("source_table", "capture_instance"),
        "last_processed_lsn": "binary",
        "last_processed_at": "timestamp_ntz",
    },
    "cdc_checkpoints": {
        **_text(
            "stage", "source_table", "last_processed_lsn", "last_processed_seq_val"
        ),
        "last_processed_at": "timestamp_ntz",
    },
}

# Entities delivered as nightly extracts. Each has a table `<entity>_extracts` and a key column `<entity>_id`.
ENTITIES = ("customer", "supplier", "employee", "product", "category")

# The operational tables in the source system from which those extracts are taken.
LIVE_TABLES = dict(
    zip(ENTITIES, ("customers", "suppliers", "employees", "products", "categories"))
)
_LIVE_SCHEMAS = dict(
    zip(LIVE_TABLES.values(), (CUSTOMER, SUPPLIER, EMPLOYEE, PRODUCT, CATEGORY))
)


def get_schema(table: str) -> dict[str, str]:
    return (TABLES | _LIVE_SCHEMAS)[table]


def get_ddl(table: str) -> str:
    return ", ".join(
        f"{column} {data_type}" for column, data_type in get_schema(table).items()
    )
