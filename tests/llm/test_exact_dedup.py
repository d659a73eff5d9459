from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import jobs
from tallyhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    NO_BROADCASTS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    uses_python_udf,
    query_expected_rows,
    table,
)
from tests.support import get_executed_plan, collect_multiset, settings, to_multiset

ROWS = [
    *EDGE_CASE_ROWS,
    (30, "TWICE"),
    (31, "Nameless"),
    (32, EDGE_CASE_TEXTS[-1].upper()),
    (33, "É"),
    (34, "é"),
    (35, "ONE text"),
]
ROWS += [
    (36, "Éa"),
    (37, "ÉA"),
    (38, "tie"),
    (38, "TIE"),
    *((doc_id, "a hot text") for doc_id in range(100, 400)),
]


def brute_force(rows, choose):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(ascii_lower(text), []).append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), i == ids.index(keep_id), sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in", "levels"),
    [("smallest", min, 2, 4), ("largest", max, 8, 2)],
)
def test_tree_aggregation_keeps_one_row_per_group(spark, keep, choose, fan_in, levels):
    result_df = find_exact_duplicates(
        table(spark, ROWS, partitions=11), keep=keep, fan_in=fan_in
    )
    assert get_executed_plan(result_df).count("REPARTITION_BY_COL") == levels
    assert "SortAggregate" in get_executed_plan(result_df) and not uses_python_udf(
        get_executed_plan(result_df)
    )
    assert collect_multiset(result_df) == to_multiset(brute_force(ROWS, choose))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        "tallyhouse.llm.exact_dedup.text_digest", lambda text: lit("00")
    )
    result_df = find_exact_duplicates(table(spark, ROWS)).drop("text_sha256")
    assert collect_multiset(result_df) == to_multiset(
        row[:-1] for row in brute_force(ROWS, min)
    )


@pytest.mark.parametrize("session", [{}, NO_BROADCASTS])
def test_removes_duplicates_and_preserves_all_columns(spark, session):
    docs_df = table(spark, ROWS)
    with settings(spark, session):
        deduped_df = drop_exact_duplicates(docs_df)
        actual = to_multiset(
            (row.doc_id, sha256(ascii_lower(row.text).encode()).hexdigest())
            for row in deduped_df.collect()
        )
    assert deduped_df.columns == docs_df.columns
    assert actual == to_multiset(
        (doc_id, digest)
        for doc_id, _, _, is_kept, digest in brute_force(ROWS, min)
        if is_kept
    )


def test_supports_case_sensitive_deduplication(spark):
    assert (
        drop_exact_duplicates(
            table(spark, [(1, "a"), (2, "A"), (3, "a")]), fold_case=False
        ).count()
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(table(spark, [])).collect()
        == drop_exact_duplicates(table(spark, [])).collect()
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert collect_multiset(jobs.exact_dedup(spark, sample_dir)) == query_expected_rows(
        sample_dir, "exact_copy_groups"
    )
