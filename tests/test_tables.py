from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse.errors import ConcurrentWriteError, MissingStateError
from tallyhouse.session import run_concurrently
from tallyhouse.sources import tables
from tallyhouse.sources.scratch import (
    IterationState,
    materialize,
    materialize_and_cleanup,
    create_scratch_folder,
    scratch_scope,
)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_readers_have_snapshot_isolation(spark, store):
    table = store.report("numbers")
    snapshot_df = table.replace(spark.range(3), night="first")
    table.append(spark.range(3, 5), batch=1)
    assert (ids(table.read()), table.notes()["night"], table.notes()["batch"]) == (
        [0, 1, 2, 3, 4],
        "first",
        1,
    )
    table.replace(spark.range(7, 8))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2], [7])
    assert "night" not in table.notes()


def test_failed_and_uncommitted_writes_are_not_visible(spark, store):
    table = store.report("numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(100).selectExpr("id div (99 - id) AS id"))
    pending_write = table.draft_append(spark.range(10, 12))
    assert (
        ids(table.read()),
        ids(pending_write.outcome()),
        pending_write.row_count,
    ) == ([0, 1, 2], [0, 1, 2, 10, 11], 2)


def test_empty_table_is_readable_but_dropped_table_raises(spark, store):
    table = store.report("numbers")
    assert table.replace(spark.range(0)).columns == ["id"]
    table.drop()
    with pytest.raises(MissingStateError):
        table.read()


def test_merge_rewrites_only_affected_partitions(spark, store):
    table = replace(store.report("numbers"), partition="id div 10")
    initial_files = set(
        table.replace(spark.range(40).selectExpr("id", "'old' AS state")).inputFiles()
    )
    updates_df = spark.range(12, 13).selectExpr("id", "'new' AS state")
    pending_write = table.draft_merge(updates_df, keys=spark.range(12, 14))
    pending_write.publish()
    assert pending_write.row_count == 9
    assert initial_files - set(table.read().inputFiles()) == {
        file for file in initial_files if "/part=1/" in file
    }
    assert dict(table.read().collect()) == {
        row_id: "old" for row_id in range(40) if row_id != 13
    } | {12: "new"}


def test_compaction_preserves_rows_and_metadata_and_rewrites_only_fragmented_partitions(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_PARTITION", 3)
    table = replace(store.report("numbers"), partition="id div 10")
    table.replace(spark.range(9, 11), night="first")
    unchanged_folder = table.manifest().folders[0]
    for row_id in (11, 12):
        table.append(spark.range(row_id, row_id + 1))
    table.compact()
    manifest = table.manifest()
    assert (manifest.partitions, manifest.folders[0], manifest.notes["night"]) == (
        {"0": 1, "1": 1},
        unchanged_folder,
        "first",
    )
    assert ids(table.read()) == [9, 10, 11, 12]


def test_write_based_on_stale_manifest_is_rejected(spark, store):
    table = store.report("numbers")
    table.replace(spark.range(1))
    pending_write = table.draft_append(spark.range(5, 6), onto=table.manifest())
    table.replace(spark.range(2))
    with pytest.raises(ConcurrentWriteError):
        pending_write.publish()
    assert ids(table.read()) == [0, 1]


def test_concurrent_appends_are_all_committed(spark, store):
    table = store.report("numbers")
    pending_writes = [
        table.draft_append(spark.range(row_id, row_id + 1)) for row_id in range(12)
    ]
    run_concurrently(
        spark, *(pending_write.publish for pending_write in pending_writes)
    )
    assert ids(table.read()) == list(range(12))


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope():
        (inner_df,) = run_concurrently(spark, partial(materialize, spark.range(3)))
        scratch_file = Path(urlparse(inner_df.inputFiles()[0]).path)
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists()
    assert ids(outer_df) == [0, 1]


def test_retains_only_latest_iteration_then_only_final_result(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    state, iteration_dfs = IterationState(), []

    def iterate():
        iteration_dfs.append(state.write(spark.range(2)))
        iteration_dfs.append(state.write(iteration_dfs[0].selectExpr("id + 1 AS id")))
        assert list(map(exists_on_disk, iteration_dfs)) == [False, True]
        return iteration_dfs[1]

    assert ids(materialize_and_cleanup(iterate)) == [1, 2] and not exists_on_disk(
        iteration_dfs[1]
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingStateError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)
