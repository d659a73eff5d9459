"""Cut long ordered sequences into consecutive slices of similar size.

Cut points come from a sample of bounded size, as in a range partitioner. They decide only which task
handles a row, never a result. They are fixed as literals, so a retried task sees the same slices.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    from_json,
    lit,
    lpad,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.session import shuffle_partitions

MAX_SLICES = 8192
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16


class SlicePlan(NamedTuple):
    """Whether a row's key `is_hot`, and the `number` of its slice: rising with the step, 0 for other keys."""

    is_hot: Column
    number: Column


def plan_slices(
    rows: DataFrame, key: Sequence[str], step: str, smallest_slice: int
) -> SlicePlan | None:
    """Cut the keys that would fill a good part of a shuffle partition on their own; None if there is none.

    `step` names the text column that orders a key's rows.
    """
    row_count = rows.count()
    slices = min(
        SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession), MAX_SLICES
    )
    slice_rows = max(row_count / slices, smallest_slice)
    if row_count <= slice_rows:
        return None

    stride = min(SAMPLES_PER_SLICE, int(slice_rows))
    key_hash = lpad(F.hex(xxhash64(*key)), 16, "0") if key else lit("")
    sampled = defaultdict(set)
    for prefix, place in (
        rows.select(key_hash, step).sample(stride / slice_rows, seed=0).collect()
    ):
        sampled[prefix].add(prefix + place)
    hot = {
        prefix: sorted(places)
        for prefix, places in sampled.items()
        if len(places) > stride
    }
    if not hot:
        return None
    cuts = sorted(cut for places in hot.values() for cut in places[stride::stride])
    is_hot = key_hash.isin(*hot)
    return SlicePlan(
        is_hot,
        when(is_hot, 1 + _search_sorted(concat(key_hash, step), cuts)).otherwise(0),
    )


def _search_sorted(place: Column, cuts: list[str]) -> Column:
    """How many of the sorted cuts lie at or before a place, by binary search."""
    points = array_literal(cuts, "string")
    jumps = array_literal(
        [1 << bit for bit in reversed(range(len(cuts).bit_length()))], "int"
    )
    return aggregate(
        jumps,
        lit(0),
        lambda passed, jump: passed
        + when(try_element_at(points, passed + jump) <= place, jump).otherwise(0),
    )


def array_literal(values: list, kind: str) -> Column:
    """A constant array that reaches the JVM in one call, where `lit` makes one per element."""
    return from_json(lit(json.dumps(values)), f"array<{kind}>")
