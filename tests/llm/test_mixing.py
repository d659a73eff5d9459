import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import col, expr

from tallyhouse.llm.jobs import source_mix
from tallyhouse.llm.mixing import Mixture, assign_cyclic_weights
from tallyhouse.operators.rows import create_literal_df
from tests.llm.corpus import NO_BROADCASTS, EDGE_CASE_ROWS, table, split_words
from tests.support import collect_multiset, settings, to_multiset


def weight_table(spark, weights):
    return create_literal_df(spark, weights, {"source": "string", "weight": "double"})


def redistribute_shares(sizes: dict, weights: dict) -> dict:
    targets, remaining_budget = {}, sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining_budget = targets | capped, remaining_budget - sum(
            capped.values()
        )


def test_samples_full_epochs_then_remainder_in_key_order(spark):
    rng = random.Random(0)
    weights = {"hot": 1, "tiny": 9, "small": 4, None: 2}
    sources = ["hot"] * 900 + ["tiny"] * 5 + ["small"] * 120 + [None] * 200
    docs = table(
        spark,
        [
            (n, "w " * rng.randrange(40), None, source)
            for n, source in enumerate(sources)
        ],
    )
    mixture = Mixture(
        weight_table(spark, weights.items()), quality=col("doc_id") % 3 + 1
    )
    draws = sorted(mixture._draws(docs).collect(), key=lambda row: row.key)
    sizes = Counter()
    for row in draws:
        sizes[row.source] += row.size

    targets = redistribute_shares(sizes, weights)
    cumulative_sizes = Counter()
    expected = {}
    for row in draws:
        epochs, remainder = divmod(targets[row.source], sizes[row.source])
        expected[row.doc_id] = row.size * (
            epochs + (cumulative_sizes[row.source] + row.size / 2 < remainder)
        )
        cumulative_sizes[row.source] += row.size

    plan = mixture.plan(docs).collect()
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {row.doc_id: row.taken for row in plan} == expected
    with settings(spark, NO_BROADCASTS | {"spark.sql.shuffle.partitions": "2"}):
        mixed_df = mixture.apply(docs.repartition(2))
        assert collect_multiset(mixed_df, "doc_id") == +Counter(
            {(row.doc_id,): row.copies for row in plan}
        )
    assert mixed_df.columns == docs.columns


def test_sampling_is_weighted_by_quality_with_zero_or_invalid_scores_last(spark):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source"
    )
    quality = expr("array(4, 1, NULL, 0, -1, double('NaN'))[int(doc_id % 6)]")
    sample_counts = collect_multiset(
        Mixture(weight_table(spark, [("a", 1)]), quality, budget=0.05).apply(docs),
        "doc_id % 6",
    )
    assert set(sample_counts) == {(0,), (1,)} and sample_counts.total() == 450
    assert 2.7 < sample_counts[(0,)] / sample_counts[(1,)] < 5


def test_handles_edge_case_rows_and_unweighted_sources(spark):
    rows = [(*row, None, "b") for row in EDGE_CASE_ROWS] + [
        (30, None, None, "empty"),
        (31, "left out", None, "unlisted"),
    ]
    weights = weight_table(spark, [("b", 1), ("b", 1), ("empty", 5), ("absent", 5)])
    plan = Mixture(weights).plan(table(spark, rows)).collect()
    assert to_multiset((row.doc_id, row.size) for row in plan) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert {row.source: row.target for row in plan} == {
        "b": sum(row.size for row in plan),
        "empty": 0,
        "unlisted": 0,
    }
    assert all(row.copies in ((1, 2) if row.source == "b" else (0,)) for row in plan)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark,
        [
            (0, "", None, source)
            for source in (None, "é", "b", "a10", "a2", "Z", "", "b")
        ],
    )
    weights = dict(assign_cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == {"": 5, "Z": 2, "a10": 1, "a2": 5, "b": 2, "é": 1, None: 5}


def test_empty_table_returns_empty_plan(spark):
    docs = table(spark, [])
    assert Mixture(assign_cyclic_weights(docs, (1,))).plan(docs).collect() == []


def test_job_samples_each_source_close_to_target_size(spark, sample_dir):
    plan = source_mix(spark, sample_dir).collect()
    by_source = {}
    for row in plan:
        by_source.setdefault(row.source, []).append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    targets = redistribute_shares(sizes, dict(zip(sorted(sizes), cycle((5, 2, 1)))))
    for source, rows in by_source.items():
        assert (rows[0].source_size, rows[0].target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
    assert all(row.taken <= 3 * row.size for row in plan)
