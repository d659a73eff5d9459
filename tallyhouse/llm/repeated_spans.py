"""Deduplicate passages across the corpus using sliding windows of sentences.

Every span of a few consecutive sentences is hashed, as in Raffel et al., "Exploring the Limits of Transfer Learning"
(2020). Spans from all documents are grouped by hash, and every occurrence after the first is removed from its text.
This step shuffles only hashes and positions.

A long passage may start and end mid-sentence, so duplicate fixed-size word windows are removed as well.
Winnowing (Schleimer, Wilkerson and Aiken, 2003) finds all of these without shuffling a hash for every word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    inline,
    length,
    rank,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.decisions import broadcast_if_small
from tallyhouse.llm.expressions import select_id_and_text, let
from tallyhouse.llm.ragged import (
    RaggedArray,
    WordOffsets,
    changes,
    expand_indices,
    mix,
    range_hashes,
    run_lengths,
)
from tallyhouse.sources.scratch import materialize

SENTENCE_TERMINATORS = list(b".!?")
CLOSING_PUNCTUATION = list(b"\"')]")
SPLIT_RADIUS = 2
ROW_KEY = ["doc_id", "checksum"]
SPAN_LOCATION = [*ROW_KEY, "begin", "end"]
SPAN_COLUMNS = (
    "high bigint, low bigint, doc_id bigint, checksum int, begin int, end int, lane int"
)

# Parallel arrays with one entry per span: text index, begin and end byte offsets in that text, and two hashes.
Spans = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that define the spans to deduplicate.

    A span is the shortest run of sentences that has either at least `sentences` sentences and `min_words` words, or
    at least `enough_words` words. `min_words` excludes stock phrases and coincidental matches of very short
    sentences. `enough_words` catches passages that consist of one or two long sentences.

    Transcripts, lists and spam often lack sentence terminators, so a sentence of more than `run_on_words` words is
    split before each word that is no longer than the two words on either side. These split points depend only on
    the neighboring words, so they are the same in every occurrence of a passage.

    Any window of `passage_words` words is also a span, so a duplicate of that length is removed in full regardless
    of where it starts.
    """

    sentences: int = 3
    min_words: int = 25
    enough_words: int = 40
    run_on_words: int = 50
    passage_words: int = 51

    def spans(self, sentence_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end sentence indices of the spans that start or end at each sentence.

        `sentence_bounds` holds the word offset of each sentence. Spans may be out of bounds at either end.
        """
        indices = np.arange(len(sentence_bounds))
        limits = self.min_words, self.enough_words
        min_idx, enough_idx = (
            np.searchsorted(sentence_bounds, sentence_bounds + limit)
            for limit in limits
        )
        ends = np.minimum(np.maximum(indices + self.sentences, min_idx), enough_idx)
        min_idx, enough_idx = (
            np.searchsorted(sentence_bounds, sentence_bounds - limit, "right") - 1
            for limit in limits
        )
        starts = np.maximum(np.minimum(indices - self.sentences, min_idx), enough_idx)
        is_new = ends[starts] != indices
        return np.append(indices, starts[is_new]), np.append(ends, indices[is_new])


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from the documents, keeping the first occurrence of each.

    Returns one row per input row with `doc_id`, the remaining `text`, `removed_bytes`, and the `removed` byte ranges
    of the original UTF-8 text.

    A sentence ends at a line break, or at a word that ends in `.`, `!` or `?`, optionally followed by a closing quote
    or bracket. A span is removed along with its trailing whitespace. Spans are equal if their words are equal.
    Occurrences are ordered by id and then position, so duplicates within a document are removed too.

    Null texts, short texts and rows with a null id are returned unchanged. Duplicate rows count as one document and
    get the same result. Different texts with the same id are separate documents, in an arbitrary but deterministic
    order.
    """
    texts = select_id_and_text(docs).withColumn("checksum", F.hash("text"))
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    sentence_spans = _find_duplicate_spans(
        texts_with_id,
        lambda batch: _extract_sentence_spans(
            RaggedArray.of_texts(batch["text"]), rule
        ),
    )
    removal_ranges = _merge_spans(
        sentence_spans.union(
            _find_duplicate_passages(texts_with_id, rule.passage_words)
        )
    )
    joined = texts.join(removal_ranges, ROW_KEY, "left").withColumn(
        "removed", coalesce("ranges", array())
    )
    return joined.select(
        "doc_id",
        _without(col("text"), col("removed")).alias("text"),
        expr(
            "aggregate(removed, 0L, (total, cut) -> total + cut.end - cut.begin) AS removed_bytes"
        ),
        "removed",
    )


def _find_duplicate_spans(
    texts: DataFrame, extract_spans: Callable[[pa.RecordBatch], Spans]
) -> DataFrame:
    """Return all spans except the first occurrence of each 128-bit hash.

    `lane` is a span's occurrence index within its batch and acts as a salt against skew. Only lane 0 can hold the
    first occurrence overall, and each lane gets at most one row per batch, however frequent the span is.
    """

    def hash_spans(batch: pa.RecordBatch) -> list:
        high, low, *location = _sort_span_rows(batch, extract_spans(batch))
        return [high, low, *location, expand_indices(run_lengths(high, low))[1]]

    occurrence_rank = rank().over(
        Window.partitionBy("high", "low", "lane").orderBy(*ROW_KEY, "begin")
    )
    ranked = map_batches(texts, hash_spans, SPAN_COLUMNS).withColumn(
        "arrival", occurrence_rank
    )
    return ranked.filter("lane > 0 OR arrival > 1").select(SPAN_LOCATION)


def _find_duplicate_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return byte ranges that cover exactly the windows of `width` words that have an earlier occurrence.

    Equal windows belong to runs with equal anchors. A run that duplicates an earlier one is returned in full. Windows
    are compared individually only where different runs share an anchor, as happens at both ends of a duplicate.
    """

    def hash_windows(batch: pa.RecordBatch) -> Spans:
        text_idx, begins, ends, high, low = _extract_word_windows(
            RaggedArray.of_texts(batch["text"]), width
        )
        offsets = batch["begin"].to_numpy()[text_idx]
        return text_idx, begins + offsets, ends + offsets, high, low

    def extract_excerpts(text_bytes: Column) -> Column:
        def extract_excerpt(byte_range: Column) -> Column:
            text = substring(
                text_bytes,
                byte_range["begin"] + 1,
                byte_range["end"] - byte_range["begin"],
            )
            return struct(byte_range["begin"].alias("begin"), text.alias("text"))

        return transform("ranges", extract_excerpt)

    anchor_runs = materialize(
        _compare_anchor_runs(texts, width)
        .filter("later OR varied")
        .select(*SPAN_LOCATION, "later")
    )
    candidates = texts.join(_merge_spans(anchor_runs.filter("NOT later")), ROW_KEY)
    excerpts = candidates.select(
        *ROW_KEY, inline(let(col("text").cast("binary"), extract_excerpts))
    )
    return (
        anchor_runs.filter("later")
        .select(SPAN_LOCATION)
        .union(_find_duplicate_spans(excerpts, hash_windows))
    )


def _compare_anchor_runs(texts: DataFrame, width: int) -> DataFrame:
    """Flag anchor runs that duplicate an earlier run (`later`) or share an anchor with a different run (`varied`).

    `lane` is assigned per anchor, which spreads frequent anchors across partitions. Equal runs can then end up in
    different lanes and go unmatched, but only if they are flagged as `varied`.
    """

    def hash_anchor_runs(batch: pa.RecordBatch) -> list:
        high, low, *location = _sort_span_rows(
            batch, _extract_anchor_runs(RaggedArray.of_texts(batch["text"]), width)
        )
        anchor_idx, lane = expand_indices(run_lengths(high))
        is_first = changes(high, low)
        return [
            high,
            low,
            *location,
            lane,
            ~is_first,
            np.bincount(anchor_idx[is_first])[anchor_idx] > 1,
        ]

    by_anchor = Window.partitionBy("high", "lane")
    has_variants = F.max("varied").over(by_anchor) | (
        F.min("low").over(by_anchor) != F.max("low").over(by_anchor)
    )
    occurrence_rank = rank().over(
        Window.partitionBy("high", "lane", "low").orderBy(*ROW_KEY, "begin")
    )
    anchor_runs = map_batches(
        texts, hash_anchor_runs, f"{SPAN_COLUMNS}, later boolean, varied boolean"
    )
    return anchor_runs.withColumn("varied", has_variants).withColumn(
        "later", col("later") | (occurrence_rank > 1)
    )


def _sort_span_rows(batch: pa.RecordBatch, spans: Spans) -> list[np.ndarray]:
    """Return the two hashes and the `SPAN_LOCATION` columns of each span, sorted in that order and deduplicated."""
    text_idx, begins, ends, high, low = spans
    columns = [
        high,
        low,
        *(batch[name].to_numpy()[text_idx] for name in ROW_KEY),
        begins,
        ends,
    ]
    order = np.lexsort(columns[::-1])
    order = order[changes(*(column[order] for column in columns))]
    return [column[order] for column in columns]


def _extract_sentence_spans(texts: RaggedArray, rule: SpanRule) -> Spans:
    """Extract and hash the spans that align with sentence boundaries."""
    words = WordOffsets.of(texts)
    bounds = _split_run_on_sentences(
        _sentence_bounds(texts, words), words, rule.run_on_words
    )
    sentence_hashes = range_hashes(words.hashes, bounds[:-1], bounds[1:])
    text_idx = np.searchsorted(words.bounds, bounds, "right") - 1

    starts, ends = rule.spans(bounds)
    is_valid = (starts >= 0) & (ends < len(bounds))
    is_valid[is_valid] = text_idx[starts[is_valid]] == text_idx[ends[is_valid] - 1]
    starts, ends = starts[is_valid], ends[is_valid]

    high, low = (
        range_hashes(sentence_hashes, starts, ends, seed).view(np.int64)
        for seed in (1, 2)
    )
    return *_to_byte_ranges(texts, words, bounds[starts], bounds[ends]), high, low


def _extract_word_windows(texts: RaggedArray, width: int) -> Spans:
    """Extract and hash every sliding window of `width` words."""
    words = WordOffsets.of(texts)
    starts = _window_starts(words, width)
    high, low = (
        range_hashes(words.hashes, starts, starts + width, seed).view(np.int64)
        for seed in (1, 2)
    )
    return *_to_byte_ranges(texts, words, starts, starts + width), high, low


def _extract_anchor_runs(texts: RaggedArray, width: int) -> Spans:
    """Extract runs of consecutive windows that share an anchor, with one hash for the anchor and one for the run.

    A window's anchor is its leftmost n-gram with the minimum hash, where n is a third of the window width.
    """
    words = WordOffsets.of(texts)
    ngram_size = (width + 2) // 3
    ngram_hashes = _sliding_reduce(
        words.hashes, ngram_size, lambda left, right: mix(mix(left) + right)
    )

    def argmin_by_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(ngram_hashes[right] < ngram_hashes[left], right, left)

    starts = _window_starts(words, width)
    anchors = _sliding_reduce(
        np.arange(len(ngram_hashes)), width - ngram_size + 1, argmin_by_hash
    )[starts]
    is_run_start = changes(anchors)
    run_starts = starts[is_run_start]
    run_ends = starts[is_run_start] + run_lengths(anchors) - 1 + width
    high = ngram_hashes[anchors[is_run_start]]
    low = range_hashes(words.hashes, run_starts, run_ends)
    return (
        *_to_byte_ranges(texts, words, run_starts, run_ends),
        high.view(np.int64),
        low.view(np.int64),
    )


def _window_starts(words: WordOffsets, width: int) -> np.ndarray:
    text_idx, offsets = expand_indices(np.maximum(np.diff(words.bounds) - width + 1, 0))
    return words.bounds[text_idx] + offsets


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every window of `width` values by combining the results of two shorter, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _to_byte_ranges(
    texts: RaggedArray, words: WordOffsets, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert each word range to a text index and a byte range in that text, including trailing whitespace."""
    text_idx = np.searchsorted(words.bounds, starts, "right") - 1
    end_bytes = np.minimum(
        np.append(words.starts, len(texts.values))[ends], texts.bounds[text_idx + 1]
    )
    return (
        text_idx,
        words.starts[starts] - texts.bounds[text_idx],
        end_bytes - texts.bounds[text_idx],
    )


def _sentence_bounds(texts: RaggedArray, words: WordOffsets) -> np.ndarray:
    """Return the index of the first word of each sentence, followed by the total word count."""
    text_bytes = texts.values
    has_closing_punct = np.isin(text_bytes[words.ends - 1], CLOSING_PUNCTUATION) & (
        words.ends - words.starts > 1
    )
    is_start = np.append(
        True,
        np.isin(text_bytes[words.ends - 1 - has_closing_punct], SENTENCE_TERMINATORS),
    )
    is_start[words.bounds] = is_start[
        np.searchsorted(words.starts, np.flatnonzero(text_bytes == ord("\n")))
    ] = True
    return np.flatnonzero(is_start)


def _split_run_on_sentences(
    bounds: np.ndarray, words: WordOffsets, run_on_words: int
) -> np.ndarray:
    """Return the sentence boundaries with additional split points inside run-on sentences."""
    word_counts = np.diff(bounds)
    word_lengths = words.ends - words.starts
    sentence_idx, offsets = expand_indices(
        np.where(
            word_counts > run_on_words, np.maximum(word_counts - 2 * SPLIT_RADIUS, 0), 0
        )
    )
    candidates = bounds[sentence_idx] + SPLIT_RADIUS + offsets
    min_lengths = np.min(
        [
            word_lengths[candidates + step]
            for step in range(-SPLIT_RADIUS, SPLIT_RADIUS + 1)
        ],
        axis=0,
    )
    return np.sort(
        np.append(bounds, candidates[word_lengths[candidates] == min_lengths])
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans into disjoint `ranges`, ready to be joined to the texts."""
    sorted_bounds = [
        sort_array(collect_list(name)).alias(f"{name}s") for name in ("begin", "end")
    ]
    ranges_expr = """zip_with(
        filter(begins, (begin, at) -> coalesce(begin > get(ends, at - 1), true)),
        filter(ends, (end, at) -> coalesce(end < get(begins, at + 1), true)),
        (begin, end) -> named_struct('begin', begin, 'end', end)
    ) AS ranges"""
    return broadcast_if_small(
        spans.groupBy(*ROW_KEY).agg(*sorted_bounds).selectExpr(*ROW_KEY, ranges_expr),
        "32 * size(ranges)",
    )


def _without(text: Column, ranges: Column) -> Column:
    def extract_remaining_segments(text_bytes: Column) -> Column:
        starts = array_prepend(ranges["end"], 0)
        stops = array_append(ranges["begin"], length(text_bytes))
        return zip_with(
            starts,
            stops,
            lambda start, stop: substring(text_bytes, start + 1, stop - start).cast(
                "string"
            ),
        )

    return when(size(ranges) == 0, text).otherwise(
        concat_ws("", let(text.cast("binary"), extract_remaining_segments))
    )
