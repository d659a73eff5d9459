"""CDC log positions. Both parts are fixed-width hex strings, so lexicographic order matches log order."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower

LSN_DIGITS = 20


class LogPosition(NamedTuple):
    """A transaction's commit log sequence number (LSN) and a sequence value within that transaction."""

    start_lsn: str
    seq_val: str


def above(position: LogPosition | None) -> Column:
    """Build a predicate matching rows strictly after `position`, or all rows if it is None.

    The columns are compared individually because a struct comparison would prevent Parquet row group skipping.
    """
    if position is None:
        return lit(True)
    lsn = col("start_lsn")
    return (lsn > position.start_lsn) | (
        (lsn == position.start_lsn) & (col("seq_val") > position.seq_val)
    )


def format_lsn(binary_lsn: Column | str) -> Column:
    """Format a binary LSN as the lowercase hex string used in the CDC logs."""
    return lower(F.hex(binary_lsn))
