"""Quality filtering with count-based heuristics and a hashed n-gram log-likelihood ratio. Runs entirely in the JVM.

Two multinomials over hashed unigrams and bigrams are fitted, one on trusted documents and one on the raw corpus,
as in Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A document's score is the
mean log ratio of its n-grams: near zero for text resembling the trusted corpus, and strongly negative for text found
only in the raw corpus. The model has a fixed size, so scoring is a per-row expression that requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.decisions import broadcast_if_small
from tallyhouse.llm.expressions import (
    WORD_PATTERN,
    let,
    find_matches,
    null_to_empty,
    zip_with_next,
)
from tallyhouse.operators.slicing import array_literal
from tallyhouse.sources.scratch import materialize_with_metrics, scratch_scope

TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20
DEFAULT_THRESHOLD = -0.4


@dataclass(frozen=True)
class QualityModel:
    """The log ratio of trusted to raw corpus probability for each n-gram hash bucket."""

    log_ratios: list[float]

    @classmethod
    @scratch_scope()
    def fit(
        cls,
        raw: DataFrame,
        trusted: DataFrame,
        *,
        hash_bits: int = 16,
        smoothing: float = 1.0,
    ) -> QualityModel:
        """Fit the model from the n-gram counts of both DataFrames.

        Raw counts are scaled to the size of the trusted corpus before `smoothing` is added to both, so sparse
        buckets get a log ratio near zero. If there is no trusted text, all log ratios are zero.
        """
        labeled = [
            docs.select("text", lit(is_trusted).alias("trusted"))
            for docs, is_trusted in ((raw, False), (trusted, True))
        ]
        ngrams = (
            labeled[0]
            .union(labeled[1])
            .select("trusted", explode(_ngram_hashes(col("text"))).alias("hash"))
        )
        counts, metrics = materialize_with_metrics(
            ngrams.groupBy(_bucket(col("hash"), 1 << hash_bits).alias("bucket")).agg(
                count_if("trusted").alias("in_trusted"),
                count_if(~col("trusted")).alias("in_raw"),
            ),
            scale="coalesce(try_divide(sum(in_trusted), sum(in_raw)), 0)",
        )
        ratio = (col("in_trusted") + smoothing) / (
            col("in_raw") * metrics["scale"] + smoothing
        )
        log_ratio_by_bucket = dict(
            counts.select("bucket", F.round(log(ratio), 4)).collect()
        )
        return cls(
            [log_ratio_by_bucket.get(bucket, 0.0) for bucket in range(1 << hash_bits)]
        )

    def score(self, text: Column) -> Column:
        """Return the mean log ratio per n-gram, or 0 if the text has no n-grams."""
        log_ratios = array_literal(self.log_ratios, "double")
        num_buckets = len(self.log_ratios)

        def mean_log_ratio(hashes: Column) -> Column:
            total = aggregate(
                hashes,
                lit(0.0),
                lambda acc, x: acc + log_ratios[_bucket(x, num_buckets)],
            )
            return total / greatest(size(hashes), lit(1))

        return let(_ngram_hashes(text), mean_log_ratio)


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep documents with at least one high-quality, non-toxic row in `labels` (`doc_id`, `quality`, `toxic`)."""
    trusted_ids = labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")
    return docs.join(broadcast_if_small(trusted_ids), "doc_id", "semi")


def score_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute quality metrics and a filter decision for each row from its text alone. Null text is treated as empty.

    - `n_words`, `word_chars`: the number of words, split on ASCII whitespace, and their total length.
    - `n_symbols`: the number of characters from `#*$%&|<>`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by any five-word window that occurs more than once.
    - `base_failed`: whether there are fewer than ten words or more than 20% of them are repeated.
    - `score`, `kept`: the model score, and whether the heuristics pass and the score is at least `threshold`.
    """
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics_df = docs.select(
        "doc_id",
        _word_counts(text).alias("words"),
        regexp_count(text, lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        let(lines, _count_duplicates).cast("long").alias("n_dup_lines"),
        model.score(text).alias("score"),
    )
    failed = _fails_heuristics(col("words"))
    return metrics_df.select(
        *(
            "doc_id",
            "words.n_words",
            "words.word_chars",
            "n_symbols",
            "n_dup_lines",
            "words.n_repeat_words",
        ),
        failed.alias("base_failed"),
        (~failed & (col("score") >= threshold)).alias("kept"),
        "score",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`."""
    text = null_to_empty("text")
    return docs.filter(
        ~let(_word_counts(text), _fails_heuristics) & (model.score(text) >= threshold)
    )


def _ngram_hashes(text: Column) -> Column:
    """Hash every unigram and bigram. Each run of punctuation counts as a separate token."""
    unigrams = transform(find_matches(text, TOKEN_PATTERN), lambda token: F.hash(token))
    return let(
        unigrams,
        lambda hashes: concat(
            hashes, zip_with_next(hashes, lambda left, right: F.hash(left, right))
        ),
    )


def _bucket(ngram_hash: Column, num_buckets: int) -> Column:
    return ngram_hash.bitwiseAND(num_buckets - 1)


def _fails_heuristics(counts: Column) -> Column:
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | too_repetitive


def _word_counts(text: Column) -> Column:
    def compute_counts(words: Column) -> Column:
        windows = let(transform(words, lambda word: xxhash64(word)), _window_hashes)
        return struct(
            size(words).cast("long").alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            let(windows, _count_repeated_words).cast("long").alias("n_repeat_words"),
        )

    return let(find_matches(text, WORD_PATTERN), compute_counts)


def _window_hashes(words: Column) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - (WINDOW_WORDS - 1), lit(0)))
    return transform(
        first_words,
        lambda word, i: xxhash64(word, *(words[i + n] for n in range(1, WINDOW_WORDS))),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count words covered by duplicate windows. Sorting makes duplicates adjacent, giving O(n log n), not O(n^2)."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = zip_with_next(
            starts,
            lambda start, next_start: least(next_start - start, lit(WINDOW_WORDS)),
        )
        return aggregate(span_lengths, lit(0), add)

    indexed = transform(
        windows,
        lambda window_hash, i: struct(window_hash.alias("hash"), i.alias("start")),
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(
        let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))
