"""Skew-tolerant window functions over long histories.

A standard window sends all rows of a key to one task. Here a hot key is split into slices of consecutive steps.
Each slice is windowed independently and also aggregated to one row; a second window over those aggregates computes
the values each slice carries over from the others. Without a hot key, only the standard window runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.rows import union_by_name
from tallyhouse.operators.slicing import SlicePlan, plan_slices
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

# Below this row count, splitting costs more than processing the rows in a single task.
SMALLEST_SLICE = 50_000


@dataclass(frozen=True)
class _WindowDirection:
    """SQL templates for a backward or forward window. `at_edge` is the aggregate that picks a slice's boundary value."""

    nearest: str
    total: str
    at_edge: str


_BACKWARD = _WindowDirection(
    nearest="last({value}) IGNORE NULLS OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    total="sum({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    at_edge="max_by",
)
# Frames that start at the current row are recomputed for every row; these expressions need only one pass.
_FORWARD = _WindowDirection(
    nearest="lead({value}) IGNORE NULLS OVER ({window})",
    total="sum({value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    " - sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
    at_edge="min_by",
)


class Timeline:
    """Window operations partitioned by key and ordered by the string column `step`. Keys must not be null."""

    def __init__(self, key: Sequence[str], slice_plan: SlicePlan | None = None):
        self._key = key
        self._slices = slice_plan

    @classmethod
    def of(cls, distribution_df: DataFrame, *key: str) -> Timeline:
        """Build a timeline, detecting hot keys once for reuse across windows.

        `distribution_df` is only used to estimate the distribution of keys and steps, so it can be a cheaper
        approximation of the data, such as a log before deduplication.
        """
        return cls(key, plan_slices(distribution_df, key, "step", SMALLEST_SLICE))

    @property
    def has_hot_keys(self) -> bool:
        return self._slices is not None

    def hot_keys_apart(
        self, job: Callable[..., DataFrame], *inputs: DataFrame
    ) -> DataFrame:
        """Run `job(timeline, *inputs)` separately on the hot keys and the remaining keys, and union the results.

        `job` must process each key independently. Each sliced window costs a shuffle, while a chain of standard
        windows shares one, so a job with many windows is faster when only the hot keys are sliced.
        """
        if self._slices is None:
            return job(self, *inputs)
        branches = (
            (self, self._slices.is_hot),
            (Timeline(self._key), ~self._slices.is_hot),
        )
        jobs = [
            partial(job, timeline, *(df.filter(condition) for df in inputs))
            for timeline, condition in branches
        ]
        return union_by_name(run_concurrently(inputs[0].sparkSession, *jobs))

    def before(
        self,
        df: DataFrame,
        *,
        per: Sequence[str] = (),
        nearest: dict[str, str] | None = None,
        total: dict[str, str] | None = None,
    ) -> DataFrame:
        """Add columns computed over the preceding rows, partitioned by the key and any `per` columns.

        `nearest` maps output column names to SQL expressions whose closest non-null value is returned; `total` maps
        output column names to non-null integer or decimal expressions to sum.
        """
        return self._look(_BACKWARD, df, [*self._key, *per], nearest or {}, total or {})

    def after(
        self,
        df: DataFrame,
        *,
        per: Sequence[str] = (),
        nearest: dict[str, str] | None = None,
        total: dict[str, str] | None = None,
    ) -> DataFrame:
        """Like `before`, but computed over the following rows."""
        return self._look(_FORWARD, df, [*self._key, *per], nearest or {}, total or {})

    def _look(
        self,
        direction: _WindowDirection,
        df: DataFrame,
        partition_cols: list[str],
        nearest: dict,
        total: dict,
    ) -> DataFrame:
        if self._slices is None:
            return df.selectExpr(
                "*",
                *_build_window_exprs(direction, partition_cols, "step", nearest, total),
            )

        sliced_df = materialize(df.withColumn("_slice", self._slices.number))
        slice_key = [*partition_cols, "_slice"]
        agg_exprs = {
            name: f"{direction.at_edge}({expr}, step) FILTER (WHERE ({expr}) IS NOT NULL)"
            for name, expr in nearest.items()
        } | {name: f"sum({expr})" for name, expr in total.items()}
        summary_df = (
            sliced_df.filter("_slice > 0")
            .groupBy(*slice_key)
            .agg(*(F.expr(sql).alias(name) for name, sql in agg_exprs.items()))
        )
        outer_nearest = {f"_outer_{name}": name for name in nearest}
        outer_total = {f"_outer_{name}": name for name in total}
        carryover_df = summary_df.selectExpr(
            *slice_key,
            *_build_window_exprs(
                direction, partition_cols, "_slice", outer_nearest, outer_total
            ),
        )
        windowed_df = sliced_df.selectExpr(
            "*", *_build_window_exprs(direction, slice_key, "step", nearest, total)
        )
        return windowed_df.join(carryover_df, slice_key, "left").selectExpr(
            *df.columns,
            *(
                f"coalesce({name}, {outer}) AS {name}"
                for outer, name in outer_nearest.items()
            ),
            *(
                f"{name} + coalesce({outer}, 0) AS {name}"
                for outer, name in outer_total.items()
            ),
        )


def _build_window_exprs(
    direction: _WindowDirection,
    partition_cols: list[str],
    order_col: str,
    nearest: dict,
    total: dict,
) -> list[str]:
    window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col}"
    return [
        *(
            f"{direction.nearest.format(value=expr, window=window)} AS {name}"
            for name, expr in nearest.items()
        ),
        *(
            f"coalesce({direction.total.format(value=expr, window=window)}, 0) AS {name}"
            for name, expr in total.items()
        ),
    ]
