"""Assign gapless row numbers without a single-partition sort.

Rows are split into buckets, numbered within each bucket, and offset by the total size of the preceding
buckets. The input is read more than once, so pass stored or materialized rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, get, lit, row_number, shiftright

from tallyhouse.operators.slicing import array_literal, plan_slices

MIN_BUCKETS = 256
MAX_BUCKETS = 65_536
BUCKET_ROWS = 1_000_000
SMALLEST_SLICE = 64

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
SERIAL_BITS = 33


def with_surrogate_key(
    rows: DataFrame, business_key: Sequence[str], name: str, *, after: int = 0
) -> DataFrame:
    """Prepend a surrogate key column with values `after + 1 .. after + n`. Rows must be unique by `business_key`.

    The assignment depends only on the set of business keys, not on files, partitions or retries, so reloading
    the same records produces the same surrogate keys.
    """

    def hash_to_bucket(num_buckets: int) -> Column:
        return expr(
            f"CAST(pmod(xxhash64({', '.join(business_key)}), {num_buckets}) AS int)"
        )

    bucket = hash_to_bucket(MIN_BUCKETS)
    bucket_sizes = _count_bucket_rows(rows, bucket)
    required_buckets = min(sum(bucket_sizes) // BUCKET_ROWS, MAX_BUCKETS)
    if required_buckets > MIN_BUCKETS:
        bucket = hash_to_bucket(required_buckets)
        bucket_sizes = _count_bucket_rows(rows, bucket)
    return _assign_row_numbers(
        rows, bucket, list(accumulate(bucket_sizes, initial=after)), business_key, name
    )


def with_row_number(rows: DataFrame, order_col: str, name: str) -> DataFrame:
    """Prepend a row number column (1..n), ordered by the unique string column `order_col`."""
    slice_plan = plan_slices(rows, [], order_col, SMALLEST_SLICE)
    bucket = slice_plan.number if slice_plan else lit(0)
    return _assign_row_numbers(
        rows,
        bucket,
        list(accumulate(_count_bucket_rows(rows, bucket), initial=0)),
        [order_col],
        name,
    )


def with_row_number_from_serial(rows: DataFrame, serial: str, name: str) -> DataFrame:
    """Replace the `serial` column with a leading row number column (1..n), without shuffling the rows.

    `serial` must be a materialized `monotonically_increasing_id`. Rows may be missing only from the end of each
    partition in which the ids were generated.
    """
    bucket = shiftright(serial, SERIAL_BITS).cast("int")
    row_index = col(serial).bitwiseAND((1 << SERIAL_BITS) - 1)
    offsets = array_literal(
        list(accumulate(_count_bucket_rows(rows, bucket), initial=1)), "bigint"
    )
    return rows.select((get(offsets, bucket) + row_index).alias(name), "*").drop(serial)


def _count_bucket_rows(rows: DataFrame, bucket: Column) -> list[int]:
    counts = dict(rows.groupBy(bucket.alias("bucket")).count().collect())
    return [counts.get(bucket_id, 0) for bucket_id in range(max(counts, default=0) + 1)]


def _assign_row_numbers(
    rows: DataFrame,
    bucket: Column,
    offsets: list[int],
    order_cols: Sequence[str],
    name: str,
) -> DataFrame:
    local_row_number = row_number().over(
        Window.partitionBy("_bucket").orderBy(*order_cols)
    )
    global_row_number = (
        get(array_literal(offsets, "bigint"), "_bucket") + local_row_number
    )
    return (
        rows.withColumn("_bucket", bucket)
        .withColumn(name, global_row_number)
        .selectExpr(name, *rows.columns)
    )
