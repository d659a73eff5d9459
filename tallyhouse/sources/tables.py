"""Parquet tables with atomic commits, using the write-audit-publish pattern.

Spark writes every change to a new folder, where the job can validate it. The change becomes visible once a small
versioned manifest references that folder or its partitions. A job that fails earlier leaves the table unchanged,
and readers get snapshot isolation because published folders are immutable.

    <table>/data/<random name>/[part=<partition>/]*.parquet
    <table>/manifests/<number>/manifest.json
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallyhouse.errors import ConcurrentWriteError, MissingStateError
from tallyhouse.operators.joins import bitmap_semi_join, split_by_bitmap, anti_join
from tallyhouse.operators.rows import observe_metrics
from tallyhouse.sources.folders import Folder, OwnedFolder
from tallyhouse.sources.layout import COMPACT_PARQUET_OPTIONS

logger = logging.getLogger(__name__)

CONFLICT_RETRIES = 3
FOLDERS_PER_PARTITION = 48
WRITERS_PER_PARTITION = 8
MIN_ROWS_PER_FILE = 20_000


def _parse_partition(folder: str) -> str:
    return folder.partition("/part=")[2]


@dataclass(frozen=True)
class Manifest:
    """A table snapshot. `notes` holds metadata that must be committed atomically with the data, such as log positions."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    @property
    def exists(self) -> bool:
        return self.schema is not None

    @property
    def partitions(self) -> Counter[str]:
        """The number of data folders per partition."""
        return Counter(map(_parse_partition, self.folders))

    def only(self, predicate: Callable[[str], bool]) -> Manifest:
        """Return this snapshot restricted to the partitions that match `predicate`."""
        return replace(
            self,
            folders=[
                folder for folder in self.folders if predicate(_parse_partition(folder))
            ],
        )


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. `run_id`, if given, is recorded in every snapshot published through this object.

    `partition` is a SQL expression for each row's partition value. Without one, the table is a single partition.
    """

    spark: SparkSession
    path: str
    run_id: str | None = None
    partition: str | None = None

    def manifest(self) -> Manifest:
        """Return the latest snapshot. Versions are contiguous, so an exponential search finds it in a few probes."""
        manifests = Folder(self.spark, f"{self.path}/manifests")
        version, stride = 0, 1
        while stride:
            if manifests.has(str(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return (
            Manifest(**json.loads(manifests.read_text(f"{version}/manifest.json")))
            if version
            else Manifest()
        )

    def exists(self) -> bool:
        return self.manifest().exists

    def notes(self) -> dict:
        return self.manifest().notes

    def read(self, snapshot: Manifest | None = None) -> DataFrame:
        """Read the given snapshot, or the latest by default. Later commits do not affect the returned DataFrame."""
        snapshot = snapshot or self.manifest()
        if not snapshot.exists:
            raise MissingStateError(f"there is no table at {self.path}")
        schema = StructType.fromJson(snapshot.schema)
        if not snapshot.folders:
            return self.spark.range(0).drop("id").to(schema.toNullable())
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/data/{name}" for name in snapshot.folders)
        )

    def partitions_for(self, keys: DataFrame) -> set[str]:
        """Return the partitions that the given keys map to."""
        if self.partition is None:
            return {""}
        return {
            name
            for (name,) in keys.selectExpr(f"string({self.partition})")
            .distinct()
            .collect()
        }

    def finds_clustered(self, df: DataFrame) -> bool:
        """Return whether writing stored rows without a shuffle would produce either few files or large ones."""
        files = df.selectExpr(
            "spark_partition_id() AS task", f"{self.partition} AS part"
        ).groupBy("task", "part")
        max_files = f"greatest({WRITERS_PER_PARTITION} * size(collect_set(part)), sum(count) / {MIN_ROWS_PER_FILE})"
        return files.count().selectExpr(f"count(*) <= {max_files}").first()[0]

    def fetch(self, keys: DataFrame, snapshot: Manifest) -> DataFrame:
        """Return the rows that match `keys`, reading only their partitions."""
        partitions = self.partitions_for(keys)
        df = self.read(snapshot.only(lambda name: name in partitions))
        if [dtype for _, dtype in keys.dtypes] == ["bigint"]:
            return bitmap_semi_join(df, keys, *keys.columns).select(
                *keys.columns, *df.drop(*keys.columns).columns
            )
        return df.join(keys, keys.columns, "semi")

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table or, if it does not exist, return an empty DataFrame with the schema of `template_df`."""
        snapshot = self.manifest()
        return self.read(snapshot) if snapshot.exists else template_df.limit(0)

    def replace(self, df: DataFrame, **notes) -> DataFrame:
        """Overwrite the table with `df` and return the rows as stored."""
        pending_write = self.draft_replace(df)
        pending_write.publish(**notes)
        return pending_write.written()

    def append(self, df: DataFrame, **notes) -> None:
        self.draft_append(df).publish(**notes)

    def note(self, *, onto: Manifest, **notes) -> None:
        """Commit a metadata-only update on top of `onto`, which must still be the latest snapshot."""
        if not self.claim(
            replace(
                onto,
                number=onto.number + 1,
                notes=onto.notes | notes | {"run_id": self.run_id},
            )
        ):
            raise ConcurrentWriteError(f"{self.path} changed after it was read")

    def drop(self) -> None:
        """Mark the table as dropped. Existing readers are unaffected."""
        while (head := self.manifest()).exists:
            self.claim(Manifest(head.number + 1))

    def draft_replace(self, df: DataFrame, *, clustered: bool = False) -> PendingWrite:
        """Prepare a full overwrite. Set `clustered` to skip the shuffle when each task covers few table partitions."""
        return self._draft(df, clustered, kept=Manifest())

    def draft_append(
        self, df: DataFrame, *, onto: Manifest | None = None, clustered: bool = False
    ) -> PendingWrite:
        """Prepare an append. If `df` was derived from this table, pass the snapshot that was read as `onto`."""
        return self._draft(df, clustered, onto=onto)

    def draft_merge(
        self,
        df: DataFrame,
        keys: DataFrame,
        *,
        onto: Manifest | None = None,
        prefilter_column: str | None = None,
    ) -> PendingWrite:
        """Prepare a merge that replaces all rows matching `keys` with `df`. Only the keys' partitions are rewritten.

        `keys` must include the table's partition columns. `prefilter_column` optionally names a non-null integer
        key column. Existing rows whose value in that column is absent from `keys` are copied without a shuffle.
        """
        onto = onto or self.manifest()
        if not onto.folders:
            return self._draft(df, onto=onto)
        affected = self.partitions_for(keys)
        existing_df = self.read(onto.only(lambda name: name in affected))
        retained = onto.only(lambda name: name not in affected)
        if prefilter_column is None or self.partition is None:
            return self._draft(
                df.unionByName(anti_join(existing_df, keys)), onto=onto, kept=retained
            )
        candidates_df, unmatched_df = split_by_bitmap(
            existing_df, keys, prefilter_column
        )
        shuffled_df = df.unionByName(anti_join(candidates_df, keys)).repartitionByRange(
            expr(self.partition), *keys.columns
        )
        return self._draft(
            shuffled_df.unionByName(unmatched_df),
            clustered=True,
            onto=onto,
            kept=retained,
        )

    def compact(self) -> None:
        """Rewrite any partitions that appends have fragmented across too many folders."""
        snapshot = self.manifest()
        fragmented = {
            name
            for name, folder_count in snapshot.partitions.items()
            if folder_count >= FOLDERS_PER_PARTITION
        }
        if fragmented:
            df = self.read(snapshot.only(lambda name: name in fragmented))
            self._draft(
                df,
                onto=snapshot,
                kept=snapshot.only(lambda name: name not in fragmented),
            ).publish()

    def _draft(
        self, df: DataFrame, clustered: bool = False, **commit_options
    ) -> PendingWrite:
        folder = OwnedFolder(self.spark, f"{self.path}/data")
        schema = df.schema.jsonValue()
        if self.partition is not None:
            # Rows of the same order share most of their values, and compress well only when colocated.
            bucket_by = "order_id" if "order_id" in df.columns else "*"
            bucket_expr = f"pmod(hash({bucket_by}), {WRITERS_PER_PARTITION}) AS _lane"
            bucketed_df = df.selectExpr(
                "*", f"string({self.partition}) AS part", bucket_expr
            )
            df = (
                bucketed_df
                if clustered
                else bucketed_df.hint("rebalance", "part", "_lane")
            ).drop("_lane")
        observed_df, observation = observe_metrics(df, row_count="count(*)")
        observed_df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
            folder.path, partitionBy=self.partition and "part"
        )
        row_count = observation.get["row_count"]
        if not row_count:
            folder.remove()
            written_folders = []
        elif self.partition is None:
            written_folders = [folder.name]
        else:
            written_folders = [
                f"{folder.name}/{name}" for name in folder.names("part=*")
            ]
        return PendingWrite(
            self,
            folder,
            Manifest(schema=schema, folders=written_folders),
            row_count,
            **commit_options,
        )

    def claim(self, snapshot: Manifest) -> bool:
        """Try to commit a snapshot under its version number. Only one concurrent writer's rename can succeed."""
        manifests = Folder(self.spark, f"{self.path}/manifests")
        manifest_json = json.dumps(asdict(snapshot), default=str)
        temp_folder = f"_{uuid.uuid4().hex}"
        manifests.write_text(f"{temp_folder}/manifest.json", manifest_json)
        manifests.rename(temp_folder, str(snapshot.number))
        return manifests.read_text(f"{snapshot.number}/manifest.json") == manifest_json


@dataclass(frozen=True)
class PendingWrite:
    """Data that has been written but not yet committed.

    If `onto` is given, the write can be committed only on top of that snapshot. `kept` is the existing data to
    retain alongside the new rows, and defaults to the whole table.
    """

    table: Table
    folder: OwnedFolder
    content: Manifest
    row_count: int
    onto: Manifest | None = None
    kept: Manifest | None = None

    def written(self) -> DataFrame:
        """Read only the rows in this write."""
        return self.table.read(self.content)

    def outcome(self) -> DataFrame:
        """Preview the full table as it will be once this write is published."""
        return self.table.read(
            self._state_after(self.onto or self.table.manifest(), {})
        )

    def checked_head(self) -> Manifest:
        """Return the latest snapshot. On a conflict, discard this write and raise `ConcurrentWriteError`."""
        head = self.table.manifest()
        if self.onto is not None and head.number != self.onto.number:
            self.discard()
            raise ConcurrentWriteError(f"{self.table.path} changed after it was read")
        return head

    def publish(self, **notes) -> None:
        while not self.table.claim(self._state_after(self.checked_head(), notes)):
            logger.debug("another writer was first to publish %s", self.table.path)

    def discard(self) -> None:
        self.folder.remove()

    def _state_after(self, head: Manifest, notes: dict) -> Manifest:
        retained = self.kept or head
        return Manifest(
            number=head.number + 1,
            schema=self.content.schema,
            folders=retained.folders + self.content.folders,
            notes=retained.notes | notes | {"run_id": self.table.run_id},
        )


def retried_on_conflict(job: Callable) -> Callable:
    """Decorate a job to retry it on `ConcurrentWriteError`, up to `CONFLICT_RETRIES` times."""

    @wraps(job)
    def wrapper(*args, **kwargs):
        for _ in range(CONFLICT_RETRIES):
            try:
                return job(*args, **kwargs)
            except ConcurrentWriteError as conflict:
                logger.warning("%s; starting over", conflict)
        return job(*args, **kwargs)

    return wrapper
