"""Run Python code over Arrow batches of bounded size."""

from __future__ import annotations

import io
import threading
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.folders import Folder
from tallyhouse.sources.scratch import create_temp_target_dir

BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PACKAGE_ARCHIVE = "tallyhouse-workers.zip"

Batches = Iterator[pa.RecordBatch]

_ship_lock = threading.Lock()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterator[Sequence]], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield each output batch as one array per column.

    Spark defaults to 10,000 rows per batch, which can use too much worker memory for long texts. Unless the
    session sets its own limit, batches are capped at `BATCH_BYTES` plus one row.
    """
    _ship_package(df.sparkSession)
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_with_schema(batches: Batches) -> Batches:
        for arrays in func(batches):
            yield pa.record_batch(list(arrays), schema=arrow_schema)

    return df.mapInArrow(apply_with_schema, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each Arrow batch independently, using `map_partitions`."""
    return map_partitions(df, lambda batches: map(func, batches), schema_ddl)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per application, unless it was imported from an archive."""
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if not package_dir.is_dir() or any(
            path.endswith(PACKAGE_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        with ZipFile(buffer := io.BytesIO(), "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = Folder(spark, create_temp_target_dir(spark))
        folder.write_bytes(PACKAGE_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{PACKAGE_ARCHIVE}")
