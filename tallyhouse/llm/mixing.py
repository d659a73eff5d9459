"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source's target is filled with full epochs first. To sample the remainder, each document gets an exponentially
distributed key divided by its quality weight. Documents are selected in key order until they fill the remainder.

To avoid sorting a whole source in one task, sizes are aggregated into narrow key ranges. A prefix sum over the
ranges finds the one where the budget runs out, and only that range is sorted. The result is one cutoff key per source.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyhouse.llm.decisions import broadcast_if_small
from tallyhouse.llm.expressions import WORD_PATTERN, find_matches, null_to_empty
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.operators.slicing import array_literal
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

MIN_QUALITY = 1e-30


@dataclass(frozen=True, eq=False)
class Mixture:
    """Sampling configuration for documents with a `source` column. Sizes are word counts; null text has size zero.

    The total target is `budget` times the corpus size, allocated by `weights` (columns `source` and `weight`).
    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed. Null is treated
    as a regular source. Sources without a positive weight are excluded, and duplicate weight entries are summed.

    `quality` is an expression over the documents. Those with null, zero or negative quality are sampled last. The
    random draw depends only on `seed`, id and text, so it is deterministic and duplicate rows are sampled together.
    """

    weights: DataFrame
    quality: Column | float = 1.0
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        The columns are `doc_id`, `size`, `source_size`, `target` (per source), `taken` (words sampled), `copies`
        and `source`. Documents are never split, so a source misses its target by at most half a document.
        """
        sampling_keys = self._draws(docs)
        copies = _copy_count(col("key"), col("epochs"), col("cut"))
        return lookup(sampling_keys, self._quotas(sampling_keys), "source").select(
            *("doc_id", "size", "source_size", "target"),
            (copies * col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, repeating each row according to its `copies` in `plan`."""
        quotas = self._quotas(self._draws(docs))
        copy_col = f"copy_{uuid.uuid4().hex}"
        key_col = f"key_of_{copy_col}"
        keyed = docs.withColumn(key_col, self._key())
        joined = keyed.join(
            quotas, keyed["source"].eqNullSafe(quotas["source"]), "left"
        )
        repeats = array_repeat(
            lit(0), _copy_count(col(key_col), quotas["epochs"], quotas["cut"])
        )
        return joined.select(keyed["*"], explode(repeats).alias(copy_col)).drop(
            key_col, copy_col
        )

    def _key(self) -> Column:
        """Return the log of the sampling key, which preserves order and spreads keys out at any quality scale."""
        row_hash = xxhash64(lit(self.seed), col("doc_id").cast("long"), "text")
        uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
        quality = greatest(
            nanvl(lit(self.quality).cast("double"), lit(0.0)), lit(MIN_QUALITY)
        )
        return log(-log(uniform)) - log(least(quality, lit(1 / MIN_QUALITY)))

    def _draws(self, docs: DataFrame) -> DataFrame:
        size = F.size(find_matches("text", WORD_PATTERN)).cast("long")
        return materialize(
            docs.select(
                "doc_id", "source", size.alias("size"), self._key().alias("key")
            )
        )

    def _quotas(self, sampling_keys: DataFrame) -> DataFrame:
        """Compute `source_size`, `target`, full `epochs` and `cut` per source. Keys below `cut` get an extra copy."""
        sizes = sampling_keys.groupBy("source").agg(F.sum("size").alias("source_size"))
        weights = (
            self.weights.filter("weight > 0")
            .groupBy("source")
            .agg(expr("double(sum(weight)) AS weight"))
        )
        sources, metrics = materialize_with_metrics(
            lookup(sizes, weights, "source").fillna(0, "weight"),
            size="sum(source_size)",
        )

        limit = self.max_epochs * col("source_size")
        words_per_weight = _solve_words_per_weight(
            sources, limit, self.budget * (metrics["size"] or 0)
        )
        targets = sources.select(
            "source",
            "source_size",
            least(col("weight") * words_per_weight, limit).alias("target"),
        )
        targets = targets.withColumn(
            "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        remainders = targets.selectExpr(
            "source", "target - epochs * source_size AS remainder"
        )
        return broadcast_if_small(
            lookup(targets, _find_cutoff_keys(sampling_keys, remainders), "source"),
            "coalesce(octet_length(source), 0)",
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, ordered by code point with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .withColumn("place", expr("coalesce(concat('a', source), 'b')"))
    )
    ranked = with_row_number(materialize(sources), "place", "rank")
    weight = array_literal(list(cycle), "double")[
        ((col("rank") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def prose_ratio(text: Column | str = "text") -> Column:
    """Return a simple quality weight in 0..1: the fraction of characters that are neither digits nor punctuation."""
    text = null_to_empty(text)
    return 1 - regexp_count(text, lit(r"[\d\p{Punct}]")) / (length(text) + 1)


def _copy_count(key: Column, epochs: Column, cutoff: Column) -> Column:
    return (epochs + when(key < cutoff, 1).otherwise(0)).cast("int")


def _solve_words_per_weight(sources: DataFrame, limit: Column, budget: float) -> float:
    """Solve for the words per unit of weight at which the budget is exhausted or every source is capped."""
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= limit
        num_capped, capped_words, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _find_cutoff_keys(sampling_keys: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find each source's exclusive cutoff key. A document is selected if over half of it fits in the remainder."""
    # A range of width 1/n holds less than 1/n of a source. A power of two keeps the range boundaries exact.
    ranges_per_unit = 1 << shuffle_partitions(sampling_keys.sparkSession).bit_length()
    bucketed = sampling_keys.withColumn("range", floor(col("key") * ranges_per_unit))

    def with_prefix_sum(df: DataFrame, order_col: str) -> DataFrame:
        running_total = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        )
        return df.withColumn("before", running_total - col("size"))

    ranges = with_prefix_sum(
        bucketed.groupBy("source", "range").agg(F.sum("size").alias("size")), "range"
    )
    cutoff_ranges = lookup(ranges, remainders, "source").filter(
        "before < remainder AND remainder <= before + size"
    )
    range_budgets = cutoff_ranges.selectExpr(
        "source", "range", "remainder - before AS room"
    )
    candidates = lookup(bucketed, range_budgets, "source", "range").filter(
        "room IS NOT NULL"
    )
    keys = with_prefix_sum(
        candidates.groupBy("source", "range", "room", "key").agg(
            F.sum("size").alias("size")
        ),
        "key",
    )
    bound = when(expr("before + size / 2 >= room"), col("key")).otherwise(
        (col("range") + 1) / ranges_per_unit
    )
    return keys.groupBy("source").agg(F.min(bound).alias("cut"))
