"""Column expressions shared by several operators. All of them run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    transform,
    translate,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def find_matches(text: Column | str, pattern: str) -> Column:
    """Return all regex matches in order, or an empty array for null input."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if it is used inside a lambda or a filter."""
    return transform(array(value), func)[0]


def zip_with_next(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each array element with the next one. The last element is paired with null."""
    return zip_with(values, F.slice(values, 2, size(values)), combine)
