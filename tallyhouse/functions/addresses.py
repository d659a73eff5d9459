"""The five address columns and related helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

ADDRESS = ("country", "region", "city", "postal_code", "address")


def with_ship_address(headers: DataFrame) -> DataFrame:
    """Rename the order header's shipping address columns to match the geography dimension."""
    return headers.withColumnsRenamed({f"ship_{field}": field for field in ADDRESS})


def filter_matchable_addresses(addresses: DataFrame) -> DataFrame:
    """Keep addresses with a non-null country and city, which are required to match an order."""
    return addresses.filter("country IS NOT NULL AND city IS NOT NULL")
