"""Access to the tables in each layer of the target folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyhouse.sources.layout import get_partition_expr
from tallyhouse.sources.scratch import create_temp_target_dir
from tallyhouse.sources.tables import Table


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    root: str
    run_id: str | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, target_dir: str | None, run_id: str | None = None
    ) -> Store:
        """Return the store at `target_dir` or, if none is given, a temporary store for the application's lifetime."""
        return cls(spark, target_dir or create_temp_target_dir(spark), run_id)

    def table(self, layer: str, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{layer}/{name}",
            self.run_id,
            get_partition_expr(layer, name),
        )

    def staging(self, name: str) -> Table:
        return self.table("staging", name)

    def warehouse(self, name: str) -> Table:
        return self.table("warehouse", name)

    def raw(self, name: str) -> Table:
        return self.table("raw", name)

    def clean(self, name: str) -> Table:
        return self.table("clean", name)

    def replica(self, name: str) -> Table:
        return self.table("replicas", name)

    def state(self, name: str) -> Table:
        return self.table("state", name)

    def quarantine(self, name: str) -> Table:
        return self.table("quarantine", name)

    def report(self, name: str) -> Table:
        return self.table("reports", name)
