"""Text cleaning that runs entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nullif, trim

# Characters with the Unicode White_Space property. SQL `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(name: str) -> Column:
    """Strip leading and trailing Unicode whitespace from the named column."""
    # Most values start and end with visible ASCII; checking those two bytes is far cheaper than `btrim`.
    starts_visible, ends_visible = (
        f"substr(binary({name}), {pos}, 1) BETWEEN X'21' AND X'7E'" for pos in (1, -1)
    )
    return expr(
        f"if({starts_visible} AND {ends_visible}, {name}, btrim({name}, '{WHITE_SPACE}'))"
    )


def stripped_or_null(name: str) -> Column:
    """Apply `strip_whitespace` and convert empty strings to null."""
    return nullif(strip_whitespace(name), lit(""))


def _normalize_nfc(name: str) -> Column:
    """Normalize the named column to Unicode NFC.

    Spark has no built-in for this, but it bundles ICU for collations, and calling ICU avoids sending every
    value through a Python worker. ASCII text is already normalized and skips the call.
    """
    compose_sql = (
        f"java_method('com.ibm.icu.text.Normalizer', 'compose', {name}, false)"
    )
    return expr(f"if(octet_length({name}) > length({name}), {compose_sql}, {name})")


def transform_text_columns(
    rows: DataFrame, names: Iterable[str], transform: Callable[[str], Column]
) -> DataFrame:
    """Apply a text transformation to each of the named columns."""
    return rows.withColumns({name: transform(name) for name in names})


def trimmed(rows: DataFrame, *names: str) -> DataFrame:
    """Trim leading and trailing ASCII spaces from the named columns."""
    return transform_text_columns(rows, names, trim)


def normalized(rows: DataFrame, *names: str) -> DataFrame:
    """Normalize columns for matching: strip whitespace, convert blanks to null and apply NFC. Case is preserved."""
    return transform_text_columns(
        transform_text_columns(rows, names, stripped_or_null), names, _normalize_nfc
    )
