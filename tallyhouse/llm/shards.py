"""Compute global positions in a table split into consecutive shards, without a single-partition sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from tallyhouse.operators.slicing import array_literal


def compute_shard_offsets(df: DataFrame, length: Column) -> list[int]:
    """Return the start offset of each `shard`: the total length of all rows in the preceding shards."""
    shard_lengths = dict(df.groupBy("shard").agg(F.sum(length)).collect())
    return list(
        accumulate(
            (
                shard_lengths.get(shard, 0)
                for shard in range(max(shard_lengths, default=0))
            ),
            initial=0,
        )
    )


def global_position(shard_offsets: list[int], local_offset_col: str) -> Column:
    return get(array_literal(shard_offsets, "bigint"), "shard") + col(local_offset_col)
