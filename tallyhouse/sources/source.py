"""The source system's tables: order snapshots, nightly extracts and change logs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.dates import timestamp
from tallyhouse.operators.rows import get_latest_records
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.schemas import get_ddl, get_schema


class Source(ABC):
    """Base class for readers of the tables declared in `schemas`."""

    spark: SparkSession

    @abstractmethod
    def scan(self, name: str) -> DataFrame:
        """Read the full table with its declared schema."""

    @abstractmethod
    def verify(self, name: str) -> None:
        """Raise an error if the stored table does not match its declared schema."""

    @abstractmethod
    def has(self, name: str) -> bool:
        """Return whether the table exists."""

    def preferring(self, spark: SparkSession) -> Source:
        """Return this source bound to the given session, if supported. The data is the same either way."""
        return self

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read a table, optionally selecting only the given columns."""
        return self.scan(name).selectExpr(*columns) if columns else self.scan(name)

    def extracts(self, entity: str, *columns: str) -> DataFrame:
        """Read all retained extracts of an entity, optionally selecting only its id, `columns` and `extracted_at`."""
        selected_columns = (f"{entity}_id", *columns, "extracted_at") if columns else ()
        return self.table(f"{entity}_extracts", *selected_columns)

    def newest_extract(self, entity: str) -> DataFrame:
        """Read the latest extract. If the table is partitioned by `extracted_at`, other partitions are pruned."""
        extracts = self.extracts(entity)
        return extracts.filter(
            col("extracted_at") == extracts.selectExpr("max(extracted_at)").scalar()
        )

    def nights(self, entity: str) -> set[datetime]:
        """Return the timestamps of the retained extracts."""
        return {
            extracted_at
            for (extracted_at,) in self.table(f"{entity}_extracts", "extracted_at")
            .distinct()
            .collect()
        }

    def nights_from(self, since: datetime | str) -> Source:
        """Return a view of this source that excludes extracts taken before `since`."""
        return _ExtractsSinceView(self, since)

    def transactions(
        self, log: str, first: str | None = None, last: str | None = None
    ) -> DataFrame:
        """Read a log between two log sequence numbers (LSNs), inclusive. An omitted bound leaves that end open."""
        df = self.scan(log)
        df = df if first is None else df.filter(col("start_lsn") >= first)
        return df if last is None else df.filter(col("start_lsn") <= last)

    def lsn_span(
        self, log: str, first: str | None = None
    ) -> tuple[str | None, str | None]:
        """Return the minimum and maximum LSN of a log, starting from `first`."""
        return tuple(
            self.transactions(log, first)
            .selectExpr("min(start_lsn)", "max(start_lsn)")
            .first()
        )

    def reaches_back_to(self, log: str, lsn: str) -> bool:
        """Return whether a log still retains any record at or before `lsn`."""
        return not self.transactions(log, last=lsn).isEmpty()

    def last_known(self, entity: str, *columns: str) -> DataFrame:
        """Return the latest extracted record for each id, including ids since deleted from the source."""
        return get_latest_records(
            self.extracts(entity, *columns), [f"{entity}_id"], "extracted_at"
        ).drop("extracted_at")


@dataclass(frozen=True)
class SourceView(Source):
    """A wrapper that delegates to another source. Subclasses add or filter rows."""

    whole: Source

    @property
    def spark(self) -> SparkSession:
        return self.whole.spark

    def scan(self, name: str) -> DataFrame:
        return self.whole.scan(name)

    def verify(self, name: str) -> None:
        self.whole.verify(name)

    def has(self, name: str) -> bool:
        return self.whole.has(name)


@dataclass(frozen=True)
class _ExtractsSinceView(SourceView):
    first: datetime | str

    def scan(self, name: str) -> DataFrame:
        df = self.whole.scan(name)
        return (
            df.filter(col("extracted_at") >= timestamp(self.first))
            if "extracted_at" in df.columns
            else df
        )


@dataclass(frozen=True)
class SourceFolder(Source):
    """A folder with one `<table>.parquet` per table, each a single file or a folder of files."""

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000

    def scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(get_ddl(name)).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def preferring(self, spark: SparkSession) -> Source:
        return replace(self, spark=spark)

    def stream(self, name: str) -> DataFrame:
        """Read the table's files as a stream, oldest first, including files that are added later."""
        # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(get_ddl(name)).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(pattern)

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.folder).has(f"{name}.parquet")

    def verify(self, name: str) -> None:
        path = f"{self.folder}/{name}.parquet"
        actual_types = dict(self.spark.read.parquet(path).dtypes)
        # Partition values are stored in folder names, so they are read as whatever type is declared.
        if Folder(self.spark, path).names("extracted_at=*"):
            actual_types["extracted_at"] = "timestamp_ntz"
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')}, not {expected_type}"
            for column, expected_type in get_schema(name).items()
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise DataQualityError(
                f"{name} does not match its declared schema: {'; '.join(mismatches)}"
            )
