"""Look up one key per row without shuffling the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, xxhash64

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import union_by_name
from tallyhouse.sources.scratch import materialize

BROADCAST_BYTES = 128 << 20
MEMBERS_PER_BLOCK = 32
BYTES_PER_BLOCK = 96


class KeyMap:
    """A two-column (id, key) mapping with `lookup` semantics. The input is read repeatedly, so materialize it first.

    A broadcast row takes several times the space of its two values, so entries are packed into small maps. These are
    broadcast if their estimated size is at most `BROADCAST_BYTES`. A regular join is used if they are larger, if
    the session disables broadcasts, or if an id is null or duplicated, which a map does not allow.
    """

    def __init__(self, mapping: DataFrame):
        self._members = mapping
        self._id, self._key = mapping.columns
        row_count, distinct_id_count, string_bytes, *overflow_counts = (
            mapping.selectExpr(
                "count(*)",
                f"count(DISTINCT {self._id})",
                f"coalesce(sum(ceil(octet_length(string({self._id})) / 8) * 8), 0)",
                *(
                    f"count({name}) - count(try_cast({name} AS int))"
                    for name in mapping.columns
                ),
            ).first()
        )
        self._types = dict(mapping.dtypes)
        self._narrow = {
            name
            for (name, dtype), overflows in zip(mapping.dtypes, overflow_counts)
            if dtype == "bigint" and not overflows
        }
        self._blocks = row_count // MEMBERS_PER_BLOCK + 1
        estimated_bytes = (
            row_count * (16 - 4 * len(self._narrow)) + self._blocks * BYTES_PER_BLOCK
        )
        estimated_bytes += string_bytes if self._types[self._id] == "string" else 0
        broadcast_enabled = not mapping.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        self.has_distinct_ids = distinct_id_count == row_count
        self.is_broadcast = (
            broadcast_enabled
            and self.has_distinct_ids
            and estimated_bytes <= BROADCAST_BYTES
        )

    def added_to(self, rows: DataFrame) -> DataFrame:
        """Add the key column by looking up each row's id. Unmatched ids get null."""
        if not self.is_broadcast:
            return lookup(rows, self._members, self._id)
        id_expr, key_expr = (
            f"try_cast({name} AS int)" if name in self._narrow else name
            for name in (self._id, self._key)
        )
        block_id = expr(f"pmod(hash({id_expr}), {self._blocks})")
        block_maps = self._members.groupBy(block_id.alias("_block")).agg(
            expr(
                f"map_from_entries(collect_list(struct({id_expr}, {key_expr}))) AS _keys"
            )
        )
        matched_key = expr(f"try_element_at(_keys, {id_expr})").cast(
            self._types[self._key]
        )
        joined = rows.join(broadcast(block_maps), block_id == col("_block"), "left")
        return joined.withColumn(self._key, matched_key).drop("_block", "_keys")


def with_lowest_key(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], key: str
) -> DataFrame:
    """Add the minimum `key` among null-safe matches in `lookup_df` on the string columns `on`, or null if none.

    Only distinct join values are shuffled and compared. The rows, which are read twice, then look up their key by a
    hash of those values. Falls back to joining on the strings themselves if the values in use have a hash collision,
    or if the rows are not file-backed and so could change between reads.
    """
    if not rows.inputFiles():
        return lookup(rows, lookup_df.groupBy(*on).agg(F.min(key).alias(key)), *on)
    combined = union_by_name(
        [rows.selectExpr(*on, "true AS _in_use"), lookup_df.select(*on, key)]
    )
    min_keys = (
        combined.groupBy(*on)
        .agg(F.min(key).alias(key), F.max("_in_use").alias("_in_use"))
        .filter("_in_use")
    )
    key_map = KeyMap(
        materialize(min_keys.select(_text_hash(on).alias("_text"), key), dense=True)
    )
    if not key_map.has_distinct_ids:
        return lookup(rows, min_keys.drop("_in_use"), *on)
    return key_map.added_to(rows.withColumn("_text", _text_hash(on))).drop("_text")


def _text_hash(columns: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, since `xxhash64` skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))
