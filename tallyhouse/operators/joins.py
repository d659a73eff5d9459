"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, shiftright, struct, when

from tallyhouse.operators.rows import union_by_name
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

LANE_ROWS = 2048
FILTER_BITMAP_WORDS = 1 << 20
ROWS_PER_CHUNK = 100_000
MAX_MARKED_ROWS = 1 << 29


def lookup(
    rows: DataFrame, lookup_df: DataFrame, *on: str, where: str = "true"
) -> DataFrame:
    """Left join `rows` to `lookup_df` using null-safe equality.

    Each row must match at most one lookup row. No broadcast is forced: Spark broadcasts the lookup table if it
    is under the broadcast threshold, and otherwise shuffles both sides and splits skewed partitions. It can only
    split them if no other operator relies on the join's shuffles, which fails when a plain equi-join shares its
    key with an adjacent aggregation. The null-safe comparison hashes differently, which prevents that reuse.
    """
    return _null_safe_join(rows, lookup_df, on, where, "left")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`, using null-safe equality."""
    return _null_safe_join(rows, keys, keys.columns, "true", "anti")


def _null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], where: str, how: str
) -> DataFrame:
    key_aliases = {name: f"_member_{name}" for name in on}
    # Keys are listed from least to most selective, but a sort-merge join is fastest with the most selective first.
    key_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in reversed(key_aliases.items())
    )
    joined = rows.join(
        lookup_df.withColumnsRenamed(key_aliases),
        expr(f"{key_condition} AND ({where})"),
        how,
    )
    return joined.drop(*key_aliases.values())


def split_by_bitmap(
    rows: DataFrame, ids: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of `ids` on integer key `on`, without shuffling them.

    The ids are broadcast as a bitmap with modular indexing, which bounds its size regardless of the number of ids.
    The first DataFrame can therefore contain false positives and still needs an exact join; the second does not.
    """
    joined, is_set = _with_bitmap(
        rows, ids, on, expr(f"pmod(shiftright({on}, 6), {FILTER_BITMAP_WORDS})")
    )
    # Making the join key depend on the bitmap stops Spark from reordering the exact join before the bitmap join.
    candidates = joined.filter(is_set).withColumn(on, when(col("_bits") != 0, col(on)))
    return candidates.select(*rows.columns), joined.filter(~is_set).select(
        *rows.columns
    )


def _with_bitmap(
    rows: DataFrame, ids: DataFrame, on: str, word_index: Column
) -> tuple[DataFrame, Column]:
    """Return the rows joined to their word of the `ids` bitmap, and a predicate that tests each row's bit."""
    bit_index = f"int({on} & 63)"
    bitmap = ids.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or(shiftleft(1L, {bit_index})) AS _bits")
    )
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    return joined, expr(f"getbit(coalesce(_bits, 0L), {bit_index}) <=> 1")


def bitmap_semi_join(rows: DataFrame, ids: DataFrame, on: str) -> DataFrame:
    """Return the rows whose integer key `on` is in `ids`, which should be materialized.

    The rows are not shuffled if the ids fit in an exact bitmap. Otherwise only the `split_by_bitmap` candidates are.
    """
    word_index = shiftright(on, 6)
    if ids.select(word_index).distinct().count() > FILTER_BITMAP_WORDS:
        candidates, _ = split_by_bitmap(rows, ids, on)
        return candidates.join(ids, on, "semi").select(*rows.columns)
    joined, is_set = _with_bitmap(rows, ids, on, word_index)
    return joined.filter(is_set).select(*rows.columns)


def unmatched(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Anti join with a bitmap prefilter on the integer key `on`, so only possible matches are shuffled."""
    candidates, non_matches = split_by_bitmap(rows, keys, on)
    return candidates.join(keys, keys.columns, "anti").unionByName(non_matches)


def unmatched_in_place(stored: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Anti join wide rows read directly from Parquet, like `unmatched` but shuffling only the key columns.

    The join finds the file and row index of each match, and these positions are broadcast as a deletion vector.
    Above `MAX_MARKED_ROWS` the vector could be too large to broadcast, so this falls back to joining the full rows.
    """
    if not 0 < stored.count() <= MAX_MARKED_ROWS:
        return unmatched(stored, keys, on)
    indexed = stored.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "shiftright(_metadata.row_index, 12) AS _block",
        "tinyint(shiftright(_metadata.row_index, 6) & 63) AS _slot",
        "int(_metadata.row_index & 63) AS _bit",
    )
    candidates, _ = split_by_bitmap(indexed, keys, on)
    matched = candidates.join(keys, keys.columns, "semi")
    bitmap_words = matched.groupBy("_file", "_block", "_slot").agg(
        expr("bit_or(shiftleft(1L, _bit)) AS _bits")
    )
    deletion_vector = bitmap_words.groupBy("_file", "_block").agg(
        expr("map_from_entries(collect_list(struct(_slot, _bits))) AS _marks")
    )
    joined = indexed.join(broadcast(deletion_vector), ["_file", "_block"], "left")
    return joined.filter(
        "getbit(coalesce(try_element_at(_marks, _slot), 0L), _bit) = 0"
    ).select(*stored.columns)


def needs_salting(row_count: str) -> Column:
    """Return a predicate for whether `salted_join` would split a key with `row_count` rows (a SQL expression)."""
    return expr(row_count) > LANE_ROWS


def salted_join(
    rows: DataFrame, right_df: DataFrame, on: Sequence[str], *, salt: str
) -> DataFrame:
    """Inner join with salting, for high fan-out joins whose output skew adaptive query execution cannot predict.

    Each key's rows are salted into buckets of about `LANE_ROWS`, and the matching `right_df` rows are replicated
    to every bucket, so no single task produces a hot key's entire output.
    """
    hot_keys = (
        rows.groupBy(*on)
        .agg(expr(f"ceil(count(*) / {LANE_ROWS}) AS _lanes"))
        .filter("_lanes > 1")
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            lookup(df, hot_keys, *on)
            .selectExpr("*", f"{salt_expr} AS _lane")
            .drop("_lanes")
        )

    rows = with_salt(rows, f"pmod(xxhash64({salt}), coalesce(_lanes, 1))")
    right_df = with_salt(right_df, "explode(sequence(0, coalesce(_lanes, 1) - 1))")
    repartitioned = rows.repartition(
        shuffle_partitions(rows.sparkSession), *on, "_lane"
    )
    # Without the merge hint, Spark could broadcast the left side and produce all output in the tasks reading the right.
    return repartitioned.join(right_df.hint("merge"), [*on, "_lane"]).drop("_lane")


def clustered_join(
    rows: DataFrame, parents: DataFrame, on: str, *, cluster: str, count_as: str
) -> DataFrame:
    """Left join `rows` to `parents`, count the rows per key and sort by `cluster`, all in one shuffle.

    `cluster` is a SQL expression over the join key. Keys with more than `ROWS_PER_CHUNK` rows are counted up front
    and split into chunks, with the parent row replicated to each chunk.
    """
    hot_keys = materialize(
        rows.groupBy(on)
        .agg(count("*").alias("_rows"))
        .filter(f"_rows > {ROWS_PER_CHUNK}")
    )
    num_chunks = f"coalesce(ceil(_rows / {ROWS_PER_CHUNK}), 1)"

    def with_chunk_id(df: DataFrame, chunk_expr: str) -> DataFrame:
        return df.join(broadcast(hot_keys), on, "left").selectExpr(
            "*", f"{chunk_expr} AS _piece"
        )

    parent_structs = parents.dropna(subset=on).select(
        on, struct(*parents.drop(on).columns).alias("_parent")
    )
    join_sides = (
        with_chunk_id(rows, f"pmod(xxhash64({', '.join(rows.columns)}), {num_chunks})"),
        with_chunk_id(parent_structs, f"explode(sequence(0, {num_chunks} - 1))"),
    )
    partition_cols = ("_cluster", on, "_piece")
    window = f"OVER (PARTITION BY {', '.join(partition_cols)})"
    combined = (
        union_by_name(join_sides)
        .withColumn("_cluster", expr(cluster))
        .repartitionByRange(*partition_cols)
        .selectExpr(
            "*",
            f"collect_list(_parent) {window} AS _parents",
            f"coalesce(_rows, count_if(_parent IS NULL) {window}) AS {count_as}",
        )
    )
    return combined.filter("_parent IS NULL").selectExpr(
        *rows.columns, count_as, "inline_outer(_parents)"
    )
