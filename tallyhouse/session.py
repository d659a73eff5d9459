"""Spark session helpers."""

from __future__ import annotations

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Job = Callable[[], object]

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A nightly run or micro-batch generates more classes than the default cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no per-session JARs, and a class loader per streaming session would defeat the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyhouse", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def with_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a session with the same config plus the given SQL overrides, without affecting concurrent jobs."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # A second `getOrCreate` leaves application-level settings in a session that cannot be set on another.
            if key in settings or error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    return session


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Job) -> list:
    """Run independent jobs concurrently and return their results in submission order.

    All jobs finish before the first failure is raised, so none is left writing in the background.
    """
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
    return [future.result() for future in futures]
