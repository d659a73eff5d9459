"""Exact deduplication by tree reduction over sorted runs of digests. Everything runs in the JVM.

Each input partition produces one run: its distinct digests, each with its smallest identifier and its count.
Every round shuffles and merges `fan_in` adjacent runs, as in a binomial reduction, until a single run remains.
Each merged run is split into `fan_in` times as many digest ranges, so the load per task does not grow between
levels, and a duplicate group of any size contributes at most `fan_in` entries to a merge.

Texts are never shuffled. To guard against digest collisions, entries at every level are merged only if they also
match on `witness`, an independent hash of the text and its length.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    conv,
    every,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftright,
    some,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from tallyhouse.llm.decisions import broadcast_if_small
from tallyhouse.llm.expressions import ascii_lower, select_id_and_text, null_to_empty
from tallyhouse.sources.scratch import materialize_with_metrics

KeepStrategy = Literal["smallest", "largest"]

DEDUP_KEY = ["text_sha256", "witness"]
RANGES_PER_RUN = 16


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    fold_case: bool = True,
    fan_in: int = 8,
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the retained row's id), `group_size`, `kept` and `text_sha256` for each row.

    Duplicates have identical text, after lowercasing A-Z if `fold_case` is set. Null text is treated as empty.
    Exactly one row per group is kept: the one with the smallest or largest id, depending on `keep`. Null ids rank
    last, and ties go to the first row in input order.
    """
    return _resolve_duplicates(docs, keep, fold_case, fan_in).drop("spelling")


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    fold_case: bool = True,
    fan_in: int = 8,
) -> DataFrame:
    """Deduplicate documents, returning the rows that `find_exact_duplicates` marks as kept."""
    duplicates = _resolve_duplicates(docs, keep, fold_case, fan_in).filter(
        "group_size > 1"
    )
    keep_flags = duplicates.groupBy("doc_id", "spelling").agg(
        every("kept").alias("all"), some("kept").alias("one")
    )
    affected = broadcast_if_small(keep_flags.filter(~col("all")))
    join_condition = docs["doc_id"].eqNullSafe(affected["doc_id"]) & (
        xxhash64(docs["text"]) == affected["spelling"]
    )
    unaffected = docs.join(affected, join_condition, "anti")
    repeated_keys = affected.filter("one")
    if repeated_keys.isEmpty():
        return unaffected
    return unaffected.union(
        docs.join(repeated_keys, join_condition, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def text_digest(text: Column) -> Column:
    return sha2(text, 256)


def _resolve_duplicates(
    docs: DataFrame, keep: KeepStrategy, fold_case: bool, fan_in: int
) -> DataFrame:
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    digests, metrics = materialize_with_metrics(
        _compute_digests(docs, fold_case), last_run="coalesce(max(run), 0)"
    )

    # Bitwise NOT reverses the id order, so the reduction can take the minimum for either strategy.
    rank = col("doc_id") if keep == "smallest" else bitwise_not("doc_id")
    sort_key = struct(isnull("doc_id"), rank, "serial", col("doc_id").alias("keep_id"))
    leaves = _reduce_by_digest(
        digests.withColumns({"first": sort_key, "group_size": lit(1)}), "run"
    )
    groups = _merge_to_root(leaves, metrics["last_run"] + 1, fan_in).filter(
        "group_size > 1"
    )

    # Join results back through the leaves: adding `run` to the join key avoids skew from large duplicate groups.
    groups_by_run = leaves.select("run", *DEDUP_KEY).join(
        groups.select(*DEDUP_KEY, "first", "group_size"), DEDUP_KEY
    )
    return digests.join(groups_by_run, ["run", *DEDUP_KEY], "left").selectExpr(
        "doc_id",
        "coalesce(first.keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(first.serial = serial, true) AS kept",
        "text_sha256",
        "spelling",
    )


def _compute_digests(docs: DataFrame, fold_case: bool) -> DataFrame:
    """Hash each text. `serial` is a unique row id; `spelling` hashes the raw text to match rows with non-unique ids."""
    texts = select_id_and_text(docs).withColumn(
        "normal",
        ascii_lower(null_to_empty("text")) if fold_case else null_to_empty("text"),
    )
    return texts.select(
        "doc_id",
        spark_partition_id().alias("run"),
        monotonically_increasing_id().alias("serial"),
        xxhash64("text").alias("spelling"),
        text_digest(col("normal")).alias("text_sha256"),
        xxhash64("normal", octet_length("normal")).alias("witness"),
    )


def _merge_to_root(entries: DataFrame, num_leaves: int, fan_in: int) -> DataFrame:
    digest_prefix = conv(substring("text_sha256", 1, 8), 16, 10).cast("long")
    leaves_per_run = 1
    while leaves_per_run < num_leaves:
        leaves_per_run *= fan_in
        digest_range = shiftright(digest_prefix * (RANGES_PER_RUN * leaves_per_run), 32)
        keyed = entries.withColumns(
            {"run": expr(f"run div {fan_in}"), "range": digest_range}
        )
        shuffled = keyed.repartition("run", "range").sortWithinPartitions(
            "run", "range", *DEDUP_KEY
        )
        entries = _reduce_by_digest(shuffled, "run", "range")
    return entries


def _reduce_by_digest(entries: DataFrame, *partition_cols: str) -> DataFrame:
    """Aggregate by `partition_cols` and `DEDUP_KEY`. Spark computes a struct minimum in one pass over sorted rows."""
    aggregations = F.min("first").alias("first"), F.sum("group_size").alias(
        "group_size"
    )
    return entries.groupBy(*partition_cols, *DEDUP_KEY).agg(*aggregations)
