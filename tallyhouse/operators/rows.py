"""General-purpose DataFrame helpers that operate on whole rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import desc, explode, expr, from_json, lit


def get_latest_records(rows: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Return the last row per key in the given order. Partial aggregation keeps hot keys cheap."""
    return _pick_per_key("max_by", rows, key, order)


def earliest(rows: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Return the first row per key in the given order."""
    return _pick_per_key("min_by", rows, key, order)


def _pick_per_key(
    agg_func: str, rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_cols = ", ".join(name for name in rows.columns if name not in key)
    order_expr = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    deduplicated = rows.groupBy(*key).agg(
        expr(f"{agg_func}(struct({value_cols}), {order_expr}) AS _picked")
    )
    return deduplicated.selectExpr(
        *(name if name in key else f"_picked.{name}" for name in rows.columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_n(
    rows: DataFrame, n: int, measure: str, tiebreaker: str, rank_col: str
) -> DataFrame:
    """Return the top `n` rows by `measure`, ranked from 1. Each task emits at most `n` rows."""
    top_rows = rows.orderBy(desc(measure), tiebreaker).limit(n)
    sort_struct = f"struct(-{measure} AS lead, {tiebreaker}, struct(*) AS member)"
    ranked = top_rows.selectExpr(
        f"sort_array(collect_list({sort_struct})) AS entries"
    ).selectExpr("posexplode(entries)")
    return ranked.selectExpr("col.member.*", f"pos + 1 AS {rank_col}")


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert a mapping of aliases to SQL expressions into `selectExpr` arguments."""
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def observe_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes SQL aggregates while the rows are written, avoiding a second scan."""
    observation = Observation()
    return rows.observe(observation, *map(expr, to_select_exprs(metrics))), observation


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: dict[str, str]
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike `createDataFrame`, this starts no Python workers."""
    rows_json = json.dumps(
        [[None if value is None else str(value) for value in row] for row in rows]
    )
    exploded = spark.range(1, numPartitions=1).select(
        explode(from_json(lit(rows_json), "array<array<string>>"))
    )
    return exploded.selectExpr(
        *(
            f"CAST(col[{index}] AS {dtype}) AS {name}"
            for index, (name, dtype) in enumerate(schema.items())
        )
    )
