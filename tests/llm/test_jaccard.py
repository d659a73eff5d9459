import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jaccard
from tallyhouse.llm.jaccard import drop_near_duplicates, find_similarity_components
from tallyhouse.llm.jobs import jaccard_components
from tallyhouse.llm.partenum import BAND_SHIFT, PartEnum
from tallyhouse.llm.ragged import RaggedArray, sizes_to_bounds
from tallyhouse.llm.shingles import build_shingle_sets
from tests import support
from tests.llm.corpus import (
    NO_BROADCASTS,
    EDGE_CASE_ROWS,
    ascii_lower,
    generate_words,
    query_expected_rows,
    table,
    split_words,
)


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width, percent):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets, 2):
        if (
            None not in (id_a, id_b)
            and set_a
            and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
        ):
            low, high = sorted((roots[id_a], roots[id_b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return support.to_multiset(
        (doc_id, len(shingle_set), roots[doc_id])
        for doc_id, shingle_set in shingle_sets
    )


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate chains of near-duplicates a few edits apart, plus unrelated texts that share boilerplate."""
    rng = random.Random(seed)
    texts = [generate_words(length, length) for length in (4, 12, 40, 90, 150)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = generate_words(
                rng.randrange(10**6), rng.randint(0, 2)
            )
        texts.append(words)
    texts += [
        generate_words(7, 60) + generate_words(1000 + i, 2 + i % 14) for i in range(40)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \n\t\u00a0\0", max_size=40)), st.integers(1, 5)
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(hashes)
        for hashes in build_shingle_sets(pa.array(texts, pa.string()), width).split()
    ]
    unhashed = [shingles(text, width) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in unhashed] for b in unhashed
    ]


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_sets_at_threshold_share_enough_signatures(percent):
    rng = np.random.default_rng(percent)
    scheme = PartEnum(percent)
    for union_size in [*range(1, 200), *range(1, 200), 1000, 20_000]:
        elements = np.sort(rng.integers(0, 2**64, union_size, dtype=np.uint64))
        # Evenly spaced differences are the worst case: they change the most signatures.
        diff_indices = np.linspace(
            0, union_size - 1, union_size * (100 - percent) // 100
        ).astype(int)
        drop_from_first = rng.random(len(diff_indices)) < rng.choice([0, 0.5, 1])
        pair = np.delete(elements, diff_indices[drop_from_first]), np.delete(
            elements, diff_indices[~drop_from_first]
        )
        set_ids, signatures = scheme.signatures(
            RaggedArray(
                np.concatenate(pair), sizes_to_bounds([len(subset) for subset in pair])
            )
        )
        shared_signatures = np.intersect1d(
            signatures[set_ids == 0], signatures[set_ids == 1]
        )
        bands, shared_counts = np.unique(
            shared_signatures >> BAND_SHIFT, return_counts=True
        )
        assert any(shared_counts > scheme.spare[bands])


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_components_match_brute_force_when_groups_span_many_tiles(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", 6)
    rows = [
        *EDGE_CASE_ROWS,
        (30, "TWICE"),
        (31, "another  text"),
        (32, "one\ntext"),
        (33, "nameless"),
        (34, ""),
    ]
    rows += [
        (20, None),
        (21, ""),
        *enumerate(generate_near_duplicates(percent, 260), 100),
    ]
    with support.settings(spark, NO_BROADCASTS if width == 5 else {}):
        actual = support.collect_multiset(
            find_similarity_components(table(spark, rows), width=width, percent=percent)
        )
    assert actual == brute_force(rows, width, percent)


def test_large_near_duplicate_group_needs_no_tiles(spark, monkeypatch):
    original_tiles, tile_counts = jaccard._tiles, []
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda df: tile_counts.append(original_tiles(df).count()) or original_tiles(df),
    )
    base_text = " ".join(generate_words(1, 100))
    docs = table(
        spark,
        [
            *((doc_id, f"{base_text} {doc_id}") for doc_id in range(5, 2_000)),
            (1, "other"),
            (None, base_text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert (support.collect_multiset(deduplicated_df, "doc_id"), tile_counts) == (
        support.to_multiset([(1,), (5,), (None,)]),
        [0],
    )


def test_empty_table_returns_no_components(spark):
    assert find_similarity_components(table(spark, [])).collect() == []


def test_job_matches_reference_query(spark, sample_dir):
    assert support.collect_multiset(
        jaccard_components(spark, sample_dir)
    ) == query_expected_rows(sample_dir, "shingle_components")
