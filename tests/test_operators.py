import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.operators import joins, numbering, timeline
from tallyhouse.operators.components import find_component_roots
from tallyhouse.operators.hierarchy import build_ancestor_paths, compute_subtree_totals
from tallyhouse.operators.joins import lookup, salted_join
from tallyhouse.operators.numbering import with_surrogate_key, with_row_number
from tallyhouse.operators.rows import (
    create_literal_df,
    earliest,
    get_latest_records,
    top_n,
)
from tallyhouse.operators.slicing import plan_slices
from tallyhouse.operators.timeline import Timeline
from tests.support import get_executed_plan, collect_multiset, settings


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame with a third of its rows on key 0 and unique `step` values unrelated to row order."""
    return spark.range(num_rows).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 200) AS key", "md5(string(id)) AS step"
    )


def test_latest_and_earliest_keep_whole_rows(spark):
    values = [("a", 1, 1), (None, 1, 2), ("c", None, 5), ("d", None, 4)]
    df = create_literal_df(
        spark, values, {"text": "string", "key": "int", "time": "int"}
    )
    assert collect_multiset(get_latest_records(df, ["key"], "time")) == Counter(
        [values[1], values[2]]
    )
    assert collect_multiset(earliest(df, ["key"], "time")) == Counter(
        [values[0], values[3]]
    )


def test_top_n_breaks_ties_by_lowest_id(spark):
    df = create_literal_df(
        spark, [(4, 7), (3, 7), (2, -1), (1, 9), (5, 7)], {"id": "int", "sales": "int"}
    )
    assert collect_multiset(top_n(df, 3, "sales", "id", "rank")) == Counter(
        [(1, 9, 1), (3, 7, 2), (4, 7, 3)]
    )


def test_lookup_is_null_safe_and_keeps_unmatched_rows(spark):
    df = create_literal_df(spark, [(None,), (0,), (1,)], {"key": "int"})
    lookup_df = create_literal_df(
        spark,
        [(None, "none"), (1, "one"), (2, "two")],
        {"key": "int", "name": "string"},
    )
    assert collect_multiset(lookup(df, lookup_df, "key")) == Counter(
        [(None, "none"), (0, None), (1, "one")]
    )


def test_lookup_allows_aqe_skew_join_between_aggregations_on_join_key(spark):
    df = make_skewed_df(spark, 90_000).withColumn(
        "key", expr("if(id % 10 < 8, 0, key)")
    )
    lookup_df = df.groupBy("key").agg(F.max("id").alias("last"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        result_df = (
            lookup(df, lookup_df, "key")
            .groupBy("key")
            .agg(F.max("step"), F.max("last"))
        )
        result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "LANE_ROWS", 20)
    left_df = make_skewed_df(spark, 3000)
    right_df = make_skewed_df(spark, 150).selectExpr("key", "id AS partner")
    joined_df = salted_join(left_df, right_df, ["key"], salt="id")
    assert collect_multiset(joined_df, "id", "partner") == collect_multiset(
        left_df.join(right_df, "key"), "id", "partner"
    )
    partition_sizes = collect_multiset(joined_df, "spark_partition_id()")
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


@pytest.mark.parametrize("bucket_rows", [numbering.BUCKET_ROWS, 3])
def test_surrogate_keys_are_gapless_and_independent_of_partitioning(
    spark, monkeypatch, bucket_rows
):
    monkeypatch.setattr(numbering, "BUCKET_ROWS", bucket_rows)
    df = spark.range(2000).selectExpr(
        "nullif(id div 2, 0) AS one", "nullif(id % 2, 0) AS other"
    )
    keyed_rows = collect_multiset(
        with_surrogate_key(df, ["one", "other"], "key", after=7)
    )
    assert sorted(key for key, *_ in keyed_rows) == list(range(8, 2008))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_multiset(
                with_surrogate_key(df.repartition(5), ["one", "other"], "key", after=7)
            )
            == keyed_rows
        )


@pytest.mark.parametrize("count", [0, 5, 5000])
def test_row_numbers_follow_sort_order(spark, count):
    rows = sorted(
        with_row_number(make_skewed_df(spark, count), "step", "number").collect(),
        key=lambda row: row.step,
    )
    assert [row.number for row in rows] == list(range(1, count + 1))


def test_only_hot_keys_are_split_into_small_contiguous_slices(spark):
    df = make_skewed_df(spark, 30_000)
    sliced_rows = (
        df.withColumn("slice", plan_slices(df, ["key"], "step", 100).number)
        .orderBy("step")
        .collect()
    )
    assert {row.slice for row in sliced_rows if row.key} == {0}
    hot_key_slices = [row.slice for row in sliced_rows if row.key == 0]
    assert hot_key_slices == sorted(hot_key_slices)
    assert max(Counter(hot_key_slices).values()) < len(sliced_rows) / 12
    assert plan_slices(df.filter("key > 0"), ["key"], "step", 100) is None


@pytest.mark.parametrize("smallest_slice", [timeline.SMALLEST_SLICE, 10])
def test_timeline_matches_sequential_scan_per_key(spark, monkeypatch, smallest_slice):
    monkeypatch.setattr(timeline, "SMALLEST_SLICE", smallest_slice)
    df = make_skewed_df(spark, 1500).selectExpr(
        "*", "id % 2 AS side", "if(id % 97 = 0, id, NULL) AS rare"
    )
    key_timeline = Timeline.of(df, "key")
    result_df = key_timeline.before(
        df, nearest={"last_rare": "rare"}, total={"sum_before": "id"}
    )
    result_df = key_timeline.after(
        result_df,
        per=["side"],
        nearest={"next_rare": "rare"},
        total={"sum_after": "id"},
    )
    actual_rows = sorted(result_df.collect(), key=lambda row: row.step)
    assert len(actual_rows) == 1500
    for key in range(200):
        key_rows = [row for row in actual_rows if row.key == key]
        for index, row in enumerate(key_rows):
            preceding, following = key_rows[:index], [
                other for other in key_rows[index + 1 :] if other.side == row.side
            ]
            assert row.last_rare == next(
                (other.rare for other in reversed(preceding) if other.rare is not None),
                None,
            )
            assert row.next_rare == next(
                (other.rare for other in following if other.rare is not None), None
            )
            assert row.sum_before == sum(other.id for other in preceding)
            assert row.sum_after == sum(other.id for other in following)


def _generate_forest(seed: int) -> dict[int, int | None]:
    """Generate a parent map with a deep chain, a long cycle with a tail, a self-loop, an orphan and random nodes."""
    rng = random.Random(seed)
    parents = {node: node - 1 for node in range(1, 200)} | {
        0: None,
        70: 106,
        150: 150,
        160: 999,
    }
    parents |= {node: rng.randrange(300) for node in range(200, 300)}
    shuffled_ids = dict(zip(range(300), rng.sample(range(300), 300))) | {
        None: None,
        999: 999,
    }
    return {
        shuffled_ids[node]: shuffled_ids[parent] for node, parent in parents.items()
    }


def _ancestor_path(parents: dict, node: int) -> list[int]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


@pytest.mark.parametrize(
    "parents",
    [_generate_forest(1), _generate_forest(2), {1: None, 2: 1, 3: 2}, {1: 2, 2: 1}, {}],
)
def test_hierarchy_operators_match_naive_parent_traversal(spark, parents):
    nodes_df = create_literal_df(
        spark, list(parents.items()), {"node": "bigint", "parent": "bigint"}
    )
    paths = {node: _ancestor_path(parents, node) for node in parents}

    def classify_path(path: list[int]) -> tuple:
        terminal_parent = parents[path[-1]]
        if terminal_parent in parents:
            return "cyclic", None
        return "rooted" if terminal_parent is None else "orphaned", tuple(
            reversed(path)
        )

    assert collect_multiset(build_ancestor_paths(nodes_df)) == Counter(
        (node, *classify_path(path)) for node, path in paths.items()
    )
    totals_df = compute_subtree_totals(
        nodes_df.selectExpr("*", "node + 1 AS weight"), ["weight"]
    )
    assert collect_multiset(totals_df) == Counter(
        (node, sum(n + 1 for n in parents if node in paths[n])) for node in parents
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(150, 199)),
        (500, 500),
        (501, None),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst}) - {None}
        components |= dict.fromkeys(merged, merged)
    roots_df = find_component_roots(
        create_literal_df(spark, edges, {"a": "int", "b": "int"})
    )
    assert collect_multiset(roots_df) == Counter(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
