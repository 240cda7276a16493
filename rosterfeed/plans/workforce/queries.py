"""Predefined workforce queries over a directory of source tables. Outputs go to scratch space."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfeed.operators.joins import union_all
from rosterfeed.plans.defaults import (
    AS_OF,
    TERM,
    month_start_before,
    create_scratch_table,
)
from rosterfeed.plans.deltas import write_delta
from rosterfeed.plans.workforce import (
    assignments,
    changes,
    diagnostics,
    feed,
    lookups,
    members,
)
from rosterfeed.plans.workforce.exits import upcoming_exits
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.feeds import FeedDelivery
from rosterfeed.sources.scratch import new_scratch_path


def jobs_in_effect(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each job's effective version, if it is active and in an eligible employee class."""
    return assignments.jobs_in_effect(Sources.from_folder(spark, data_dir), as_of)


def open_assignments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the jobs in effect that have an open contract and a valid organisation."""
    return assignments.open_assignments(Sources.from_folder(spark, data_dir), as_of)


def registered_college(
    spark: SparkSession, data_dir: str, term: str = TERM
) -> DataFrame:
    """Return the college of each person registered in `term` or a later term."""
    return members.registered_college(Sources.from_folder(spark, data_dir), term)


def workforce_members(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, term: str = TERM
) -> DataFrame:
    """Return the feed population, before contact details are joined."""
    return members.workforce_members(Sources.from_folder(spark, data_dir), as_of, term)


def workforce_contact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email, phone and emergency contact for each current public ID."""
    return lookups.contact_lookup(Sources.from_folder(spark, data_dir))


def workforce_address_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home and work address for each current public ID."""
    return lookups.address_lookup(Sources.from_folder(spark, data_dir))


def workforce_roster_build(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, term: str | None = TERM
) -> DataFrame:
    """Build the 22-column roster table and read it back."""
    table = create_scratch_table(spark, "workforce-roster")
    return feed.build_workforce_table(
        Sources.from_folder(spark, data_dir), table, as_of, term
    )


def workforce_feed_export(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, term: str | None = TERM
) -> DataFrame:
    """Build and export the roster, and return the written lines."""
    return _run_feed(spark, data_dir, as_of, term).lines


def workforce_feed_readback(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, term: str | None = TERM
) -> DataFrame:
    """Export the feed, then parse its files as the downstream consumer would."""
    delivery = _run_feed(spark, data_dir, as_of, term)
    return feed.read_workforce_feed(
        spark, delivery.path, new_scratch_path(spark, "quarantine")
    )


def workforce_feed_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, term: str | None = TERM
) -> DataFrame:
    """Simulate recovery: run last month's feed, stop the current run after its build, then resume.

    Returns counts of the final outputs, which must match those of a single uninterrupted run.
    """
    sources = Sources.from_folder(spark, data_dir)
    table = create_scratch_table(spark, "workforce-roster")
    output_dir = new_scratch_path(spark, "workforce-feed")
    feed.run_workforce_feed(sources, table, output_dir, month_start_before(as_of), term)
    feed.build_workforce_table(sources, table, as_of, term)
    delivery = feed.run_workforce_feed(
        sources, table, output_dir, as_of, term, resume=True
    )
    outputs = {
        "roster_rows": table.read(),
        "conflict_ids": feed.conflicts_table(table)
        .read()
        .select("student_id")
        .distinct(),
        "feed_lines": delivery.lines.filter(~F.col("is_header")),
        "rejected_lines": delivery.rejected,
    }
    return union_all(
        df.agg(F.lit(measure).alias("measure"), F.count("*").alias("total"))
        for measure, df in outputs.items()
    )


def workforce_feed_delta(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, term: str = TERM
) -> DataFrame:
    """Return the sign-on IDs to add, remove or resend since the start of last month."""
    sources = Sources.from_folder(spark, data_dir)
    previous_df = members.workforce_members(sources, month_start_before(as_of), term)
    current_df = members.workforce_members(sources, as_of, term)
    return write_delta(
        previous_df, current_df, "pers_net_id", create_scratch_table(spark, "delta")
    )


def workforce_history_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, months: int = 6
) -> DataFrame:
    """Merge the last `months` month-start snapshots into a history table and return it."""
    sources = Sources.from_folder(spark, data_dir)
    history_table = create_scratch_table(spark, "workforce-history")
    for months_back in reversed(range(months)):
        changes.merge_run_into_history(
            sources, history_table, month_start_before(as_of, months_back)
        )
    return history_table.read()


def workforce_exclusion_reasons(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the reason each job is included in or excluded from the feed."""
    return diagnostics.exclusion_reasons(Sources.from_folder(spark, data_dir), as_of)


def upcoming_workforce_exits(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return when and why each open assignment will drop out of the feed."""
    return upcoming_exits(Sources.from_folder(spark, data_dir), as_of)


def ambiguous_lookup_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, term: str = TERM
) -> DataFrame:
    """Return all ambiguous lookups, flagging those that would fail a strict build."""
    return diagnostics.find_ambiguous_lookups(
        Sources.from_folder(spark, data_dir), as_of, term
    )


def workforce_rule_change_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the jobs and people each organisation would lose under each earlier, stricter rule."""
    return diagnostics.rule_change_impact(Sources.from_folder(spark, data_dir), as_of)


def _run_feed(
    spark: SparkSession, data_dir: str, as_of: datetime, term: str | None
) -> FeedDelivery:
    table = create_scratch_table(spark, "workforce-roster")
    output_dir = new_scratch_path(spark, "workforce-feed")
    return feed.run_workforce_feed(
        Sources.from_folder(spark, data_dir), table, output_dir, as_of, term
    )
