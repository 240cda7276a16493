"""Track assignment history across workforce runs."""

from __future__ import annotations

from datetime import datetime

from rosterfeed.errors import TableError
from rosterfeed.operators.changes import merge_snapshot
from rosterfeed.plans.steps import step
from rosterfeed.plans.workforce.assignments import (
    JOB_KEY,
    DEFAULT_JOB_RULES,
    JobRules,
    open_assignments,
)
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.tables import StoredTable


def merge_run_into_history(
    sources: Sources,
    history: StoredTable,
    as_of: datetime,
    rules: JobRules = DEFAULT_JOB_RULES,
) -> None:
    """Merge a snapshot of the assignments open at `as_of` into the history table.

    Runs must be merged in chronological order; the latest one may be rerun.
    """
    with step("merge workforce history"):
        high_watermark = history.label()
        if high_watermark and as_of < datetime.fromisoformat(high_watermark):
            raise TableError(
                f"the history at '{history.path}' already reaches {high_watermark}"
            )
        assignments = open_assignments(sources, as_of, rules)
        snapshot = assignments.select(*JOB_KEY, "contract_type", "title", "department")
        existing_history = history.read() if history.exists() else None
        history.replace(
            merge_snapshot(existing_history, snapshot, as_of), label=as_of.isoformat()
        )
