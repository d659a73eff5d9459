"""Build slowly changing dimension (SCD) Type 2 history from repeated full extracts.

Each business key has at most one row per load, so its window partition is bounded by the number of loads to merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_by_name

SCD2_COLUMNS = ("start_date", "end_date", "is_current", "version")


def compare_loads(
    loads: DataFrame,
    business_key: Sequence[str],
    tracked_exprs: Sequence[str],
    current: DataFrame | None = None,
) -> DataFrame:
    """Detect changes per business key across loads, starting from its `current` stored version if there is one.

    `loads` has the dimension columns and `extracted_at`; a change in any SQL expression in `tracked_exprs` creates
    a new version. Values are compared directly rather than by a hash of concatenated strings, which would confuse
    ('a||b', 'c') with ('a', 'b||c'). Any number of loads costs one shuffle, and the result is the same as
    merging them sequentially.

    Return every input row with its validity interval and an `outcome`: 'stored', 'new', 'changed' or 'unchanged'.
    Columns found only in the stored versions, such as a surrogate key, are carried forward to the key's later rows.
    """
    rows = loads.withColumnRenamed("extracted_at", "start_date").selectExpr(
        "*", "CAST(NULL AS bigint) AS _stored"
    )
    value_cols = [name for name in loads.columns if name != "extracted_at"]
    inherited_cols = []
    if current is not None:
        inherited_cols = [
            name for name in current.columns if name not in (*value_cols, *SCD2_COLUMNS)
        ]
        rows = union_by_name(
            [
                rows,
                current.drop("end_date", "is_current").withColumnRenamed(
                    "version", "_stored"
                ),
            ]
        )

    key_window = f"PARTITION BY {', '.join(business_key)} ORDER BY start_date, _stored NULLS LAST"
    running_window = f"{key_window} ROWS UNBOUNDED PRECEDING"
    return (
        rows.selectExpr(
            "*", f"struct({', '.join(tracked_exprs) or 'true'}) AS _tracked"
        )
        .selectExpr("*", f"lag(_tracked) OVER ({key_window}) AS _earlier")
        .selectExpr(
            "*",
            """CASE WHEN _stored IS NOT NULL THEN 'stored'
                    WHEN _earlier IS NULL THEN 'new'
                    WHEN _earlier <=> _tracked THEN 'unchanged'
                    ELSE 'changed' END AS outcome""",
        )
        .selectExpr(
            *(
                f"first({name}) OVER ({running_window}) AS {name}"
                for name in inherited_cols
            ),
            *value_cols,
            "outcome",
            "start_date",
            f"lead(if(outcome = 'changed', start_date, NULL)) IGNORE NULLS OVER ({key_window}) AS end_date",
            f"sum(coalesce(_stored, int(outcome <> 'unchanged'))) OVER ({running_window}) AS version",
        )
        .selectExpr("*", "tinyint(end_date IS NULL) AS is_current")
        .selectExpr(*inherited_cols, *value_cols, *SCD2_COLUMNS, "outcome")
    )


def versions(comparison: DataFrame) -> DataFrame:
    """Return the dimension rows from the output of `compare_loads`, dropping unchanged rows."""
    return comparison.filter("outcome <> 'unchanged'").drop("outcome")


def compute_load_statistics(comparison: DataFrame) -> DataFrame:
    """Count the source, new, changed, unchanged, closed and inserted rows for each load."""
    by_load = comparison.filter("outcome <> 'stored'").groupBy(
        col("start_date").alias("extracted_at")
    )
    return by_load.agg(
        expr("count(*) AS source_rows"),
        *(
            expr(f"count_if(outcome = '{outcome}') AS {outcome}_rows")
            for outcome in ("new", "changed", "unchanged")
        ),
    ).selectExpr(
        "*", "changed_rows AS closed_rows", "new_rows + changed_rows AS inserted_rows"
    )


def join_as_of(
    rows: DataFrame, history: DataFrame, business_key: str, event_time: str
) -> DataFrame:
    """Join each row to the dimension version in effect at its `event_time`, with nulls if there is none."""
    is_effective = (
        f"{event_time} >= start_date AND (end_date IS NULL OR {event_time} < end_date)"
    )
    return lookup(rows, history, business_key, where=is_effective).drop(*SCD2_COLUMNS)
