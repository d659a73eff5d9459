"""Cluster near-duplicates using an exact Jaccard self-join on word shingles.

1. Generate PartEnum signatures for each document and drop those that no other document shares.
2. Choose the best-connected document of each shared signature as its pivot. Documents with the same pivot form
   a candidate group, and any two similar documents share at least one group.
3. Compare each member with its pivot. This resolves a duplicate group of any size with one comparison per member.
4. Members that do not match their pivot may still match each other. Compare them with the rest of the group in
   tiles of bounded size, each of which returns only a spanning forest of its edges.
5. Compute connected components from the edges.

Buckets are never capped and no connectivity is lost, yet no step materializes all pairs in a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.decisions import broadcast_if_small
from tallyhouse.llm.expressions import select_id_and_text
from tallyhouse.llm.partenum import BAND_SHIFT, PartEnum
from tallyhouse.llm.ragged import RaggedArray, expand_indices, run_lengths
from tallyhouse.llm.shingles import build_shingle_sets
from tallyhouse.operators.components import find_component_roots
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.slicing import array_literal
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize, materialize_and_cleanup

BLOCK_SHINGLES = 1 << 19
BLOCK_DOCUMENTS = 512
MATRIX_COLUMNS = 2048


def find_similarity_components(
    docs: DataFrame, *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected component) for each row.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at least
    `percent`. Shorter texts form a single shingle. Null and blank texts have no shingles and are never linked.
    Rows with the same id are treated as one document with the links of all their texts. Rows with a null id are
    never linked and get a null component.
    """

    def count_shingles(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], build_shingle_sets(batch["text"], width).sizes]

    counts = map_batches(
        select_id_and_text(docs), count_shingles, "doc_id bigint, n_shingles bigint"
    )
    roots = _find_roots(docs, width, percent).toDF("doc_id", "root")
    return lookup(counts, roots, "doc_id").selectExpr(
        "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the smallest-id document per component (see `find_similarity_components`) and all rows with a null id."""
    duplicate_ids = broadcast_if_small(_find_roots(docs, width, percent).select("node"))
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["node"], "anti")


def _find_roots(docs: DataFrame, width: int, percent: int) -> DataFrame:
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    scheme = PartEnum(percent)

    def compute_roots() -> DataFrame:
        candidates = materialize_and_cleanup(
            lambda: _build_candidate_groups(
                _find_shared_signatures(texts, width, scheme), scheme
            )
        )
        shingle_sets = materialize(
            _build_candidate_shingle_sets(texts, candidates, width)
        )
        compared = materialize(_compare_with_pivots(candidates, shingle_sets, percent))
        pivot_edges = compared.filter("settled").select("doc_id", "pivot")
        return find_component_roots(
            pivot_edges.union(_link_identical_sets(shingle_sets)).union(
                _find_remaining_links(compared, shingle_sets, percent)
            )
        )

    return materialize_and_cleanup(compute_roots)


def _find_shared_signatures(
    texts: DataFrame, width: int, scheme: PartEnum
) -> DataFrame:
    """Return `signature` and `doc_id` for signatures that occur more than once. This is the join's only large shuffle.

    `lane` salts each signature with its occurrence index in the batch, so each window partition receives at most
    one row per batch.
    """

    def compute_signatures(batch: pa.RecordBatch) -> list:
        doc_indices, signatures = scheme.signatures(
            build_shingle_sets(batch["text"], width)
        )
        order = np.argsort(signatures)
        occurrences = run_lengths(signatures[order])
        salt = np.empty(len(order), np.int32)
        is_repeated = np.empty(len(order), bool)
        salt[order], is_repeated[order] = expand_indices(occurrences)[1], np.repeat(
            occurrences > 1, occurrences
        )
        return [signatures, batch["doc_id"].to_numpy()[doc_indices], salt, is_repeated]

    doc_signatures = map_batches(
        texts,
        compute_signatures,
        "signature bigint, doc_id bigint, lane int, repeats_in_batch boolean",
    )
    repeats_across_batches = (
        count("*").over(Window.partitionBy("signature", "lane")) > 1
    )
    shared = doc_signatures.withColumn(
        "shared", col("repeats_in_batch") | repeats_across_batches
    ).filter("shared")
    return materialize(shared.select("signature", "doc_id"))


def _build_candidate_groups(signatures: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return a (`pivot`, `doc_id`) pair for each non-pivot member of a candidate group.

    Boilerplate produces signatures shared by unrelated documents, so each document first prunes its most frequent
    ones, up to `scheme.spare` per band. The rarest signature shared by two similar documents is retained in both.
    """
    frequencies = signatures.groupBy("signature").agg(count("*").alias("frequency"))
    counted = lookup(signatures, frequencies, "signature").withColumn(
        "band", shiftright("signature", BAND_SHIFT)
    )
    band_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("frequency"), "signature"
    )
    shared_count = count("*").over(
        band_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    pivot_score = shiftleft(least(shared_count, lit(1 << 20)), 42) + shiftrightunsigned(
        xxhash64("doc_id"), 22
    )
    prune_limit = array_literal(scheme.spare.tolist(), "bigint")[
        col("band").cast("int")
    ]
    ranked = counted.withColumns(
        {
            "standing": pivot_score,
            "ignored": row_number().over(band_window) <= prune_limit,
        }
    )
    retained = materialize(
        ranked.filter("NOT ignored").select("signature", "doc_id", "standing")
    )

    pivots = retained.groupBy("signature").agg(
        max_by("doc_id", "standing").alias("pivot")
    )
    return (
        lookup(retained, pivots, "signature")
        .filter("doc_id <> pivot")
        .select("pivot", "doc_id")
        .distinct()
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return `doc_id`, `shingles` and the set's `digest` for every document in a candidate group."""

    def compute_shingles(batch: pa.RecordBatch) -> list:
        shingles = build_shingle_sets(batch["text"], width)
        digests = [
            xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingles.split()
        ]
        return [
            batch["doc_id"],
            digests,
            RaggedArray(shingles.values.view(np.int64), shingles.bounds).as_lists(),
        ]

    candidate_ids = broadcast_if_small(
        candidates.selectExpr("explode(array(pivot, doc_id)) AS doc_id").distinct()
    )
    candidate_texts = texts.join(candidate_ids, "doc_id", "semi").distinct()
    shingle_sets = map_batches(
        candidate_texts,
        compute_shingles,
        "doc_id bigint, digest binary, shingles array<bigint>",
    )
    return shingle_sets.filter(size("shingles") > 0)


def _compare_with_pivots(
    candidates: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return candidates with their shingle set's `digest` and `size`; `settled` marks those that match their pivot."""
    pivot_sets = shingle_sets.selectExpr(
        "doc_id AS pivot", "shingles AS pivot_shingles"
    )
    pairs = lookup(lookup(candidates, shingle_sets, "doc_id"), pivot_sets, "pivot")
    intersection_size = size(array_intersect("shingles", "pivot_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("pivot_shingles")
    is_similar = intersection_size * (100 + percent) >= total_size * percent
    return pairs.select(
        "pivot",
        "doc_id",
        "digest",
        size("shingles").alias("size"),
        is_similar.alias("settled"),
    )


def _link_identical_sets(shingle_sets: DataFrame) -> DataFrame:
    """Link documents with identical shingle sets, so a tile only needs one representative per set."""
    representatives = shingle_sets.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return lookup(shingle_sets, representatives, "digest").select("doc_id", "first")


def _find_remaining_links(
    compared: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return edges connecting candidates that did not match their pivot to all similar documents in their groups."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        adjacency = _similarity_matrix(
            RaggedArray.of_lists(tile["shingles"].combine_chunks()), percent
        )
        endpoints = tile["doc_id"].to_numpy()[
            np.array(list(_spanning_forest(adjacency)), int).reshape(-1, 2).T
        ]
        return pa.table({"doc_id": endpoints[0], "other": endpoints[1]})

    tile_key = ["pivot", "row_block", "column_block"]
    tile_sets = (
        _tiles(compared)
        .join(shingle_sets, ["doc_id", "digest"])
        .select(*tile_key, "doc_id", "shingles")
    )
    partitioned = tile_sets.repartition(
        shuffle_partitions(shingle_sets.sparkSession), *tile_key
    )
    return partitioned.groupBy(*tile_key).applyInArrow(
        find_tile_edges, "doc_id bigint, other bigint"
    )


def _tiles(compared: DataFrame) -> DataFrame:
    """Hash-partition each group's distinct sets into blocks, unmatched sets first, and emit a row per set and tile.

    A tile is a pair of blocks. Pairs of `settled` blocks are skipped because the pivot already connects them.
    """
    distinct_sets = compared.groupBy("pivot", "digest", "size", "settled").agg(
        F.min("doc_id").alias("doc_id")
    )
    block_fraction = greatest(col("size") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS))
    block_counts = distinct_sets.groupBy("pivot").agg(
        ceil(F.sum(when(~col("settled"), block_fraction).otherwise(0))).alias(
            "open_blocks"
        ),
        ceil(F.sum(when(col("settled"), block_fraction).otherwise(0))).alias(
            "settled_blocks"
        ),
        count("*").alias("members"),
    )
    blocks = (
        lookup(distinct_sets, block_counts, "pivot")
        .filter("open_blocks > 0 AND members > 1")
        .selectExpr(
            *("pivot", "doc_id", "digest"),
            "if(settled, open_blocks, 0) + pmod(xxhash64(digest), if(settled, settled_blocks, open_blocks)) AS own",
            "explode(sequence(0, open_blocks + if(settled, 0, settled_blocks) - 1)) AS other",
        )
    )
    return blocks.selectExpr(
        "*", "least(own, other) AS row_block", "greatest(own, other) AS column_block"
    )


def _similarity_matrix(shingle_sets: RaggedArray, percent: int) -> np.ndarray:
    """Return a boolean matrix of similar set pairs, counting shared elements with incidence matrix products."""
    sizes = shingle_sets.sizes
    order = np.argsort(shingle_sets.values)
    occurrences = run_lengths(shingle_sets.values[order])
    rows = expand_indices(sizes)[0][order[np.repeat(occurrences > 1, occurrences)]]
    columns = expand_indices(occurrences[occurrences > 1])[0]

    intersection_sizes = np.zeros((len(sizes), len(sizes)))
    for offset in range(0, np.count_nonzero(occurrences > 1), MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [offset, offset + MATRIX_COLUMNS]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - offset + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - offset] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes * (100 + percent) >= np.add.outer(sizes, sizes) * percent


def _spanning_forest(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    unvisited = np.ones(len(adjacency), bool)
    for root in range(len(adjacency)):
        stack = [root] if unvisited[root] else []
        unvisited[root] = False
        while stack:
            node = stack.pop()
            for neighbour in np.flatnonzero(adjacency[node] & unvisited):
                unvisited[neighbour] = False
                stack.append(neighbour)
                yield node, neighbour
