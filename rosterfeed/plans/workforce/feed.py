"""Entry points for the workforce feed: build the roster table, export it, or do both."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterfeed.errors import AmbiguousLookupError
from rosterfeed.plans.steps import format_as_of_label, step
from rosterfeed.plans.workforce.assignments import DEFAULT_JOB_RULES, JobRules
from rosterfeed.plans.workforce.roster import ROSTER_COLUMNS, roster_and_conflicts
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.feeds import FeedDelivery, FeedLayout, read_feed, write_feed
from rosterfeed.sources.tables import StoredTable

log = logging.getLogger(__name__)

LABELS = tuple(name.upper() for name in ROSTER_COLUMNS)
LAYOUT = FeedLayout(ROSTER_COLUMNS, LABELS, delimiter="\t")


def conflicts_table(table: StoredTable) -> StoredTable:
    """Return the table that stores the ambiguous lookups from the latest roster build."""
    return StoredTable(table.spark, f"{table.path}/conflicts")


def build_workforce_table(
    sources: Sources,
    table: StoredTable,
    as_of: datetime,
    term: str | None = None,
    strict: bool = False,
    rules: JobRules = DEFAULT_JOB_RULES,
) -> DataFrame:
    """Overwrite the roster table and return its contents. `term` defaults to the current term.

    Ambiguous lookups are always written to the conflicts table. With `strict`, they also fail the
    build and the existing roster is left unchanged.
    """
    with step("build workforce roster"):
        term = sources.resolve_term(term)
        log.info("building the workforce roster as of %s for term %s", as_of, term)
        roster, conflicts = roster_and_conflicts(sources, as_of, term, rules)
        stored_conflicts = conflicts_table(table)
        stored_conflicts.replace(conflicts)
        if strict and (
            first_conflict := stored_conflicts.read()
            .orderBy("student_id", "lookup")
            .first()
        ):
            raise AmbiguousLookupError(
                f"the {first_conflict.lookup} lookup has {first_conflict.matches} candidates for id "
                f"{first_conflict.student_id}; all conflicts are in '{stored_conflicts.path}'"
            )
        table.replace(roster, _format_run_label(as_of, term, strict, rules))
        return table.read()


def export_workforce_feed(
    table: StoredTable,
    output_dir: str,
    strict: bool = False,
    file_name: str | None = None,
    sanitize: bool = False,
    labels: Sequence[str] = LABELS,
) -> FeedDelivery:
    """Write the feed file from the roster table without reading the source tables."""
    with step("export workforce feed"):
        layout = replace(LAYOUT, labels=labels)
        return write_feed(table.read(), layout, output_dir, strict, file_name, sanitize)


def run_workforce_feed(
    sources: Sources,
    table: StoredTable,
    output_dir: str,
    as_of: datetime,
    term: str | None = None,
    strict: bool = False,
    file_name: str | None = None,
    sanitize: bool = False,
    rules: JobRules = DEFAULT_JOB_RULES,
    resume: bool = False,
    labels: Sequence[str] = LABELS,
) -> FeedDelivery:
    """Build the roster table, then export the feed.

    Each step overwrites its output, so an interrupted run is safe to retry. With `resume`, the
    build is skipped if it already completed with the same arguments.
    """
    if resume and table.label() == _format_run_label(
        as_of, sources.resolve_term(term), strict, rules
    ):
        log.info("the workforce roster as of %s is already built", as_of)
    else:
        build_workforce_table(sources, table, as_of, term, strict, rules)
    return export_workforce_feed(table, output_dir, strict, file_name, sanitize, labels)


def read_workforce_feed(
    spark: SparkSession, path: str, quarantine_path: str, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Read a delivered feed into the roster's columns and quarantine malformed records."""
    return read_feed(spark, path, replace(LAYOUT, labels=labels), quarantine_path)


def _format_run_label(as_of: datetime, term: str, strict: bool, rules: JobRules) -> str:
    return format_as_of_label(as_of, f"term {term}", f"strict {strict}", rules)
