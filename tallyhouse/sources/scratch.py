"""Intermediate results, materialized on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import MissingStateError
from tallyhouse.operators.rows import observe_metrics
from tallyhouse.sources.folders import OwnedFolder
from tallyhouse.sources.layout import COMPACT_PARQUET_OPTIONS

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """A new folder under `spark.checkpoint.dir`. Only a one-machine session may leave that setting unset."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise MissingStateError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = tempfile.gettempdir()
    return OwnedFolder(spark, f"{base_dir}/tallyhouse")


def create_temp_target_dir(spark: SparkSession) -> str:
    """Create a temporary target directory for a job. It is deleted when the application exits."""
    folder = create_scratch_folder(spark)
    folder.remove_on_exit()
    return folder.path


def materialize(rows: DataFrame, *, dense: bool = False) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage.

    Parquet is used instead of an RDD checkpoint, so downstream steps benefit from column pruning and the
    planner has accurate sizes when choosing broadcast joins. The files are kept until the enclosing
    `scratch_scope` exits, or until the application exits if there is none. `dense` trades CPU time for smaller files.
    """
    return _write(
        rows,
        create_scratch_folder(rows.sparkSession),
        **(COMPACT_PARQUET_OPTIONS if dense else {}),
    )


def _write(rows: DataFrame, folder: OwnedFolder, **options: str) -> DataFrame:
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    rows.write.options(**options).parquet(folder.path)
    if tracked_folders is None:
        folder.remove_on_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with SQL aggregate metrics observed during the write."""
    return IterationState().write_with(rows, **metric_exprs)


def materialize_and_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_fn` and delete its intermediate results."""
    return IterationState().write_only(build_fn)


class IterationState:
    """Materialized state of an iterative algorithm. Each iteration's files are deleted once the next is written."""

    def __init__(self) -> None:
        self._folder: OwnedFolder | None = None

    def write(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession
        )
        materialized_df = _write(rows, self._folder)
        if previous_folder:
            previous_folder.remove()
        return materialized_df

    def write_with(
        self, rows: DataFrame, **metric_exprs: str
    ) -> tuple[DataFrame, dict]:
        """Write the next state and return it with SQL aggregate metrics observed during the write."""
        rows, observation = observe_metrics(rows, **metric_exprs)
        return self.write(rows), observation.get

    def write_only(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Write the result of `build_fn` as the next state and delete its intermediate results."""
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(self.write, build_fn())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything materialized inside the `with` block or decorated job when it exits."""
    tracked_folders: list[OwnedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()
