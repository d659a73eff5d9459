"""The warehouse calendar range, with helpers for date keys, period labels and timestamps."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

# The calendar dimension covers these years in full.
FIRST_YEAR = 1990
LAST_YEAR = 2030

ORDER_DATES = ("order_date", "required_date", "shipped_date")
DATE_KEYS = tuple(f"{col_name}_key" for col_name in ORDER_DATES)


def in_calendar(col_name: str) -> Column:
    """Return whether a date or timestamp column is within the calendar range, or null for null input."""
    return expr(f"year({col_name}) BETWEEN {FIRST_YEAR} AND {LAST_YEAR}")


def to_calendar_date(col_name: str) -> Column:
    """Cast a column to date, returning null for placeholder dates outside the calendar range."""
    return when(in_calendar(col_name), expr(f"CAST({col_name} AS date)"))


def date_key(col_name: str) -> Column:
    """Return the yyyymmdd date key, or null outside the calendar. The calendar has no gaps, so no join is needed."""
    return when(
        in_calendar(col_name),
        expr(f"year({col_name}) * 10000 + month({col_name}) * 100 + day({col_name})"),
    )


def order_date_keys() -> dict[str, Column]:
    """Return the date key expressions for the three order header dates, keyed by output column name."""
    return {key: date_key(col_name) for col_name, key in zip(ORDER_DATES, DATE_KEYS)}


def date_from_key(col_name: str) -> Column:
    return expr(
        f"make_date({col_name} div 10000, {col_name} div 100 % 100, {col_name} % 100)"
    )


def quarter_label(col_name: str) -> Column:
    """Format a date as a quarter label, such as `2024-Q3`."""
    return expr(f"concat(year({col_name}), '-Q', quarter({col_name}))")


def month_label(col_name: str) -> Column:
    """Format a date as a month label, such as `2024-07`."""
    return expr(
        f"concat(lpad(year({col_name}), 4, '0'), '-', lpad(month({col_name}), 2, '0'))"
    )


def floor_to_half_hour(col_name: str) -> Column:
    """Round a timestamp down to the half hour, regardless of the session time zone."""
    date_parts = f"year({col_name}), month({col_name}), day({col_name})"
    return expr(
        f"make_timestamp_ntz({date_parts}, hour({col_name}), minute({col_name}) - minute({col_name}) % 30, 0)"
    )


def timestamp(value: datetime | str | None) -> Column:
    """Build a `timestamp_ntz` literal; `lit` alone would shift the value between the local and session time zones."""
    return lit(None if value is None else str(value)).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
