"""Write and read token ids as ORC files sorted by document id.

ORC stores the ids with its integer run-length encoding, which packs them to the bit width of the vocabulary. Files
are split into stripes that Spark reads in parallel. Each stripe has a row index and Bloom filters on `doc_id`, so
a filter on that column can skip files, stripes and row groups using only their metadata.

    <folder>/part-*.orc            one file per shard, holding a contiguous range of documents
    <folder>/_shard_starts.json    the global token offset of each shard; written last
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tallyhouse.llm.batches import Batches, map_partitions
from tallyhouse.llm.expressions import select_id_and_text
from tallyhouse.llm.ragged import RaggedArray
from tallyhouse.llm.shards import global_position, compute_shard_offsets
from tallyhouse.llm.token_ids import worker_encoder
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.folders import Folder

STORED_COLUMNS = (
    "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, ids array<int>"
)
SHARD_OFFSETS_FILE = "_shard_starts.json"
INDEX_STRIDE = 1000


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    shards: int | None = None,
    stripe_bytes: int = 32 << 20,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids to a new folder.

    The texts are shuffled once, into `shards` range partitions (default: the number of shuffle partitions). They are
    tokenized after the shuffle because token ids take more space than text. A null or empty text yields only
    `end_id`. Null document ids sort first. Rows with the same id are all written, in an order that depends only on
    their texts.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode_partition(batches: Batches) -> Iterator[list]:
        token_offset = 0
        for batch in batches:
            ids, bounds = RaggedArray.of_lists(
                worker_encoder(definition).encode(batch["text"])
            )
            tokens = RaggedArray(
                np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            )
            yield [
                batch["doc_id"],
                batch["shard"],
                token_offset + tokens.bounds[:-1],
                tokens.sizes,
                tokens.as_lists(),
            ]
            token_offset += len(tokens.values)

    sort_keys = [col("doc_id"), xxhash64("text")]
    partitioned_docs = select_id_and_text(docs).repartitionByRange(
        shards or shuffle_partitions(spark), *sort_keys
    )
    sorted_docs = partitioned_docs.sortWithinPartitions(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": INDEX_STRIDE,
        "orc.create.index": True,
        "orc.row.index.stride": INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_partitions(sorted_docs, encode_partition, STORED_COLUMNS).write.options(
        **options
    ).orc(folder)
    shard_offsets = compute_shard_offsets(_stored(spark, folder), col("n_tokens"))
    Folder(spark, folder).write_text(SHARD_OFFSETS_FILE, json.dumps(shard_offsets))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `doc_id`, `start` (global token offset), `n_tokens` and `ids` of every document.

    Filters on `doc_id` are pushed down to the ORC indexes, and `ids` is decoded only if it is selected.
    """
    shard_offsets = json.loads(Folder(spark, folder).read_text(SHARD_OFFSETS_FILE))
    start = global_position(shard_offsets, "start_in_shard").alias("start")
    return _stored(spark, folder).select("doc_id", start, "n_tokens", "ids")


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(STORED_COLUMNS).orc(folder)
