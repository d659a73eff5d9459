import math
import random
import re
from collections import Counter
from statistics import mean

import pytest

from tallyhouse.llm.jobs import likelihood_ratio_quality, read_table
from tallyhouse.llm.quality import (
    QualityModel,
    drop_low_quality,
    score_quality,
    filter_trusted_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, uses_python_udf, table, split_words
from tests.support import get_executed_plan, collect_multiset, to_multiset


def expected_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "a\n", "\n", " \n", "🙂# ", "<|> "]
    rows = [
        *EDGE_CASE_ROWS,
        (30, "spam " * 40_000),
        *((n, "".join(rng.choices(fragments, k=n % 90))) for n in range(100, 500)),
    ]
    docs = table(spark, rows)
    model = QualityModel.fit(docs, docs.limit(0))
    scored_df = score_quality(docs, model)
    filtered_df = drop_low_quality(docs, model)
    expected = [expected_base_metrics(*row) for row in rows]
    assert collect_multiset(scored_df) == to_multiset(
        (*metrics, not metrics[-1], 0.0) for metrics in expected
    )
    assert filtered_df.columns == docs.columns
    assert collect_multiset(filtered_df, "doc_id") == to_multiset(
        metrics[:1] for metrics in expected if not metrics[-1]
    )


def test_score_is_mean_log_ratio_of_smoothed_multinomials(spark):
    raw_texts = ["the cat sat.", "the dog sat.", "buy!! buy!! now!!", ""]

    def ngrams(*texts):
        token_lists = [re.findall(r"\w+|[.!]+", text) for text in texts]
        return [
            ngram
            for tokens in token_lists
            for ngram in (*tokens, *zip(tokens, [*tokens[1:], None]))
        ]

    raw_counts = Counter(ngrams(*raw_texts))
    trusted_counts = Counter(ngrams(*raw_texts[:2]))
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log((trusted_counts[ngram] + 0.5) / (count * scale + 0.5))
        for ngram, count in raw_counts.items()
    }
    docs = table(spark, enumerate(raw_texts))
    scored_df = score_quality(
        docs, QualityModel.fit(docs, docs.filter("doc_id < 2"), smoothing=0.5)
    )
    expected = {
        doc_id: mean([log_ratios[ngram] for ngram in ngrams(text)] or [0])
        for doc_id, text in enumerate(raw_texts)
    }
    assert dict(scored_df.select("doc_id", "score").collect()) == pytest.approx(
        expected, abs=1e-4
    )


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = QualityModel.fit(
        docs, filter_trusted_documents(docs, labels.filter("pmod(hash(doc_id), 2) = 0"))
    )
    held_out_rows = (
        score_quality(docs, model)
        .join(labels.filter("pmod(hash(doc_id), 2) = 1"), "doc_id")
        .collect()
    )
    assert (
        mean(row.kept for row in held_out_rows if row.quality and not row.base_failed)
        > 0.99
    )
    assert mean(row.kept for row in held_out_rows if not row.quality) < 0.1


def test_empty_table_returns_no_scores(spark):
    docs = table(spark, [])
    assert score_quality(docs, QualityModel.fit(docs, docs)).collect() == []


def test_job_scores_every_document_without_python_udf_or_shuffle(spark, sample_dir):
    scored_df = likelihood_ratio_quality(spark, sample_dir)
    assert not uses_python_udf(
        get_executed_plan(scored_df)
    ) and "Exchange" not in get_executed_plan(scored_df)
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert collect_multiset(scored_df.drop("kept", "score")) == to_multiset(
        expected_base_metrics(*row) for row in docs
    )
