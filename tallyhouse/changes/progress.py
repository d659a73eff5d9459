"""Track which changes the fact table contains and where to resume, using log positions rather than timestamps.

Three metadata entries are committed together with the fact table's rows:

* `baseline_through`: the positions reflected in the order tables when the baseline was loaded from them.
* `applied_through`: the positions up to which changes have been applied on top of the baseline.
* `checkpoints_seen`: the apply checkpoints that were current at the time.

While those checkpoint rows are still current, the metadata takes precedence, because checkpoints can lag after an
interrupted run or be ahead after a reload. Any other row was written later, possibly by an operator, and is honored.
"""

from __future__ import annotations

import logging
import re

from tallyhouse.changes.checkpoints import (
    APPLY,
    CheckpointStore,
    CheckpointRecord,
    require_apply_positions,
    standing,
)
from tallyhouse.changes.logs import FACT_LOGS
from tallyhouse.functions.positions import LSN_DIGITS, LogPosition
from tallyhouse.sources.tables import Manifest

logger = logging.getLogger(__name__)

Positions = dict[str, LogPosition]


def build_baseline_metadata(
    checkpoints: CheckpointStore, copied_through: str | None = None
) -> dict:
    """Build the metadata for a new baseline. Call before reading the order tables so it never overstates progress.

    The order tables contain transactions up to the LSN `copied_through`. If it is omitted, they are assumed to
    match the source's own apply checkpoints, and any later changes are reapplied.
    """
    current_checkpoints = checkpoints.marks(APPLY)
    if copied_through is not None:
        if not re.fullmatch(f"[0-9a-f]{{{LSN_DIGITS}}}", copied_through):
            raise ValueError(
                f"{copied_through!r} is not a log sequence number of {LSN_DIGITS} lower-case hex digits"
            )
        baseline_positions = {
            log.source_table: LogPosition(copied_through, "f" * LSN_DIGITS)
            for log in FACT_LOGS
        }
    elif checkpoints.own.exists():
        baseline_positions = standing(checkpoints.handed_over, APPLY)
    else:
        baseline_positions = {
            table: record.position for table, record in current_checkpoints.items()
        }
    return {
        "baseline_through": baseline_positions,
        "checkpoints_seen": current_checkpoints,
    }


def get_baseline_positions(
    fact_manifest: Manifest, checkpoints: CheckpointStore
) -> Positions:
    """Return the baseline's high-water marks. Source checkpoints that were missing at load time must exist by now."""
    recorded_positions = _positions_from_metadata(fact_manifest, "baseline_through")
    if len(recorded_positions) == len(FACT_LOGS):
        return recorded_positions
    return require_apply_positions(
        standing(checkpoints.handed_over, APPLY) | recorded_positions
    )


def get_applied_positions(
    fact_manifest: Manifest, checkpoints: CheckpointStore
) -> Positions:
    """Return the high-water marks of the applied changes, falling back to those of the baseline."""
    return _positions_from_metadata(
        fact_manifest, "applied_through"
    ) or get_baseline_positions(fact_manifest, checkpoints)


def get_resume_positions(
    fact_manifest: Manifest,
    applied_positions: Positions,
    current_checkpoints: dict[str, CheckpointRecord],
) -> Positions:
    """Return the positions that the next apply run resumes from, given the current checkpoints."""

    def resolve_position(table: str, record: CheckpointRecord) -> LogPosition:
        if list(record) == fact_manifest.notes.get("checkpoints_seen", {}).get(table):
            return applied_positions[table]
        if "applied_through" not in fact_manifest.notes:
            # A checkpoint that is ahead of a fresh baseline was written for the fact table before the reload.
            return min(record.position, applied_positions[table])
        if record.position != applied_positions[table]:
            logger.warning(
                "%s: the checkpoint was moved from %s to %s",
                table,
                applied_positions[table],
                record.position,
            )
        return record.position

    return {
        table: resolve_position(table, record)
        for table, record in current_checkpoints.items()
    }


def _positions_from_metadata(fact_manifest: Manifest, key: str) -> Positions:
    return {
        table: LogPosition(*position)
        for table, position in fact_manifest.notes.get(key, {}).items()
    }
