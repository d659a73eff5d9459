"""Replay late-arriving changes, which landed behind the apply checkpoints, into the fact in log order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.changes.apply import apply_changes
from tallyhouse.changes.audits import find_late_changes
from tallyhouse.changes.checkpoints import CheckpointStore
from tallyhouse.changes.logs import CHANGE_KEY, FACT_LOGS, CdcLog, clean_changes
from tallyhouse.changes.readers import landed_fact_logs
from tallyhouse.operators.rows import union_by_name
from tallyhouse.plans.cycle import stored_fact
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.source import Source, SourceFolder
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import retried_on_conflict
from tallyhouse.staging.fact import LINE_KEY, LINE_COLUMNS
from tallyhouse.warehouse.fact import FactSnapshot

VALUE_COLUMNS = [name for name in LINE_COLUMNS if name not in LINE_KEY]


def recover_late_changes(source: Source, store: Store) -> DataFrame:
    """Restate every order that has a late change, and return the live lines that were added, removed or changed.

    Each row has its `repair` type, its new values, and its previous net sales and freight. Orders are recomputed
    from the baseline in log order, so no change is applied twice and a rerun returns no rows.
    """
    previous_fact = stored_fact(source, store)
    late_df = materialize(find_late_changes(source, FACT_LOGS))
    recovered_by_log = {}
    for log in FACT_LOGS:
        late_for_log_df = late_df.filter(late_df["source_table"] == log.source_table)
        recovered_by_log[log] = materialize(
            clean_changes(
                source.table(log.table).join(late_for_log_df, list(CHANGE_KEY), "semi")
            )
        )
        _add_to_clean_table(recovered_by_log[log], log, store)
    order_ids_df = materialize(
        union_by_name(
            changes.select("order_id") for changes in recovered_by_log.values()
        ).distinct()
    )
    apply_changes(
        landed_fact_logs(source),
        store,
        CheckpointStore.of(source, store),
        restate=order_ids_df,
    )

    def select_affected_lines(fact: FactSnapshot, alias: str) -> DataFrame:
        lines_df = (
            fact.around(order_ids_df)
            .live_lines()
            .join(order_ids_df, "order_id", "semi")
        )
        return lines_df.selectExpr(
            *LINE_KEY, f"struct({', '.join(VALUE_COLUMNS)}) AS {alias}"
        )

    comparison_df = select_affected_lines(previous_fact, "old").join(
        select_affected_lines(FactSnapshot.of(store), "new"), list(LINE_KEY), "full"
    )
    return comparison_df.filter("NOT old <=> new").selectExpr(
        *LINE_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS repair",
        "new.*",
        "old.net_sales AS previous_net",
        "old.allocated_freight AS previous_freight",
    )


@retried_on_conflict
def _add_to_clean_table(changes: DataFrame, log: CdcLog, store: Store) -> None:
    """Append missing changes to the clean table, if it exists, so the CDC cycle sees them when reprocessing the orders."""
    table = store.clean(log.table)
    manifest = table.manifest()
    if manifest.exists:
        table.draft_append(
            changes.join(table.read(manifest), list(CHANGE_KEY), "anti"), onto=manifest
        ).publish()


def cdc_late_change_recovery(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply changes that landed behind the checkpoints to the stored fact, and return the corrected lines."""
    return recover_late_changes(
        SourceFolder(spark, source_dir), Store.at(spark, target_dir)
    )
