"""Build a globally sorted index of WARC captures using an external merge sort.

Each reader task sorts its captures by URL key and date and writes the sorted run to shared storage. The runs are
then range-partitioned into partitions of bounded size, and each task merges its slice of every run with a loser
tree. File and offset break ties, so even a single URL's history can span multiple partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    when,
)

from tallyhouse.llm.batches import Batches, map_partitions
from tallyhouse.llm.expressions import ascii_lower, let, null_to_empty
from tallyhouse.llm.ragged import sizes_to_bounds, run_lengths
from tallyhouse.llm.shards import global_position, compute_shard_offsets
from tallyhouse.llm.warc import CAPTURE_COLUMNS, read_warc
from tallyhouse.operators.joins import lookup
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize_and_cleanup, materialize_with_metrics

ORDER = ["url_key", "date", "file", "offset"]
URL_PARTS = r"(?s)^[^:/?#]*://(?:[^/?#]*@)?(?:www\d*\.)?([^:/?#]*)(?::(?:80|443)\b)?([^/?#]*)/?([^?#]*)\??([^#]*)"
ROWS_PER_BATCH = 4096


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key: `https://www.Example.org/a?y=2&x=1#top` becomes `org,example)/a?x=1&y=2`.

    This sorts a site's pages and subdomains together. Values without `://` are only lowercased.
    """

    def to_surt(lowercase_url: Column) -> Column:
        host, port, path, query = (
            regexp_extract(lowercase_url, URL_PARTS, group) for group in (1, 2, 3, 4)
        )
        sorted_query = concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
        reversed_host = array_join(reverse(split(host, r"\.")), ",")
        key = concat_ws(
            "", reversed_host, port, lit(")/"), path, when(query != "", sorted_query)
        )
        return when(lowercase_url.rlike(URL_PARTS), key).otherwise(lowercase_url)

    return let(ascii_lower(null_to_empty(url)), to_surt)


def build_capture_index(
    spark: SparkSession, folder: str, *, captures_per_range: int = 250_000
) -> DataFrame:
    """Return the `read_warc` columns without payloads, plus `url_key`, `position` and `capture_number`.

    `position` is a 0-based global index, ordered by URL key, date, file and offset. `capture_number` is the
    1-based index within each URL key.
    """
    merged = materialize_and_cleanup(
        lambda: _merge_sorted_runs(
            read_warc(spark, folder, with_payloads=False), captures_per_range
        )
    )
    position = global_position(compute_shard_offsets(merged, lit(1)), "place")
    index = merged.withColumn("position", position).drop("shard", "place")
    first_positions = index.groupBy("url_key").agg(F.min("position").alias("first"))
    return (
        lookup(index, first_positions, "url_key")
        .withColumn("capture_number", expr("position - first + 1"))
        .drop("first")
    )


def get_capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return all captures with the same URL key as `url`, oldest first."""
    return index.filter(col("url_key") == url_key(lit(url))).orderBy("position")


def loser_tree_merge(runs: Sequence[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs. Nodes store comparison losers, so advancing a run only updates its path to the root."""
    heads = [next(run, None) for run in runs]

    def precedes(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    num_runs = len(runs)
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    while num_runs and heads[winner := winners[1]] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        winners[1] = winner


def _merge_sorted_runs(captures: DataFrame, captures_per_range: int) -> DataFrame:
    """Sort captures globally, adding `url_key`, `shard` (range partition id) and `place` (index within the shard)."""
    sorted_captures = captures.withColumn(
        "url_key", url_key(col("url"))
    ).sortWithinPartitions(*ORDER)
    numbered = sorted_captures.withColumns(
        {"run": spark_partition_id(), "serial": monotonically_increasing_id()}
    )
    runs, metrics = materialize_with_metrics(numbered, captures="count(*)")

    num_ranges = max(
        shuffle_partitions(captures.sparkSession),
        -(-metrics["captures"] // captures_per_range),
    )
    partitioned = (
        runs.repartitionByRange(num_ranges, *ORDER)
        .sortWithinPartitions("serial")
        .drop("serial")
    )
    schema_ddl = f"{CAPTURE_COLUMNS}, url_key string, shard int, place bigint"
    return map_partitions(
        partitioned.withColumn("shard", spark_partition_id()), _merge_range, schema_ddl
    )


def _merge_range(batches: Batches) -> Iterator[list]:
    if not (batches := list(batches)):
        return
    batch = pa.concat_batches(batches)
    bounds = sizes_to_bounds(run_lengths(batch["run"].to_numpy())).tolist()
    merged = loser_tree_merge(
        [_keys(batch, start, end) for start, end in zip(bounds, bounds[1:])]
    )
    for offset in range(0, len(batch), ROWS_PER_BATCH):
        indices = [key[-1] for key in islice(merged, ROWS_PER_BATCH)]
        yield [
            *batch.drop_columns("run").take(indices).columns,
            np.arange(offset, offset + len(indices)),
        ]


def _keys(batch: pa.RecordBatch, start: int, end: int) -> Iterator[tuple]:
    """Yield `(*sort_key, row_index)` for each row of a run."""
    for offset in range(start, end, ROWS_PER_BATCH):
        chunk = batch.slice(offset, min(ROWS_PER_BATCH, end - offset))
        yield from zip(*(chunk[name].to_pylist() for name in ORDER), range(offset, end))
