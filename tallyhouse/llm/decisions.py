"""Size-aware broadcasting for joining per-document results back to the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyhouse.sources.scratch import materialize_with_metrics

BROADCAST_BYTES = 32 << 20
BYTES_PER_ROW = 96


def broadcast_if_small(df: DataFrame, variable_bytes: str = "0") -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its estimated size is at most `BROADCAST_BYTES`.

    Broadcasting avoids shuffling the document text in the subsequent join. If the DataFrame is too large or the
    session disables broadcasts, both sides are shuffled. `variable_bytes` is a SQL expression for the size of a
    row's strings and arrays.
    """
    materialized, metrics = materialize_with_metrics(
        df, size=f"coalesce(sum({BYTES_PER_ROW} + {variable_bytes}), 0)"
    )
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        broadcast(materialized)
        if broadcast_enabled and metrics["size"] <= BROADCAST_BYTES
        else materialized
    )
