"""Predefined quality queries over a directory of source tables. Outputs go to scratch storage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterfeed.plans.defaults import AS_OF, TERM
from rosterfeed.plans.quality import rosters, snapshot, sources
from rosterfeed.plans.students.roster import student_roster
from rosterfeed.plans.workforce.roster import workforce_roster
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.scratch import new_scratch_path


def feed_unsafe_values(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, term: str = TERM
) -> DataFrame:
    """Find roster values that would corrupt an unescaped feed line."""
    return rosters.find_unsafe_values(*_build_rosters(spark, data_dir, as_of, term))


def feed_overlong_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, term: str = TERM
) -> DataFrame:
    """Find people whose lines an export rejects as too long, and the field to shorten."""
    return rosters.find_overlong_rows(*_build_rosters(spark, data_dir, as_of, term))


def feed_repeated_sign_ons(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, term: str = TERM
) -> DataFrame:
    """Find sign-on IDs that are duplicated within a feed."""
    return rosters.find_duplicate_sign_on_ids(
        *_build_rosters(spark, data_dir, as_of, term)
    )


def feed_disagreements(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, term: str = TERM
) -> DataFrame:
    """Find fields that differ between the two feeds for the same person."""
    return rosters.find_feed_mismatches(*_build_rosters(spark, data_dir, as_of, term))


def contact_completeness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, term: str = TERM
) -> DataFrame:
    """Return the completeness of workforce contact details, per department and overall."""
    workforce = workforce_roster(Sources.from_folder(spark, data_dir), as_of, term)
    return rosters.contact_completeness(workforce)


def source_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cleaned snapshot of the feed sources and return counts per table."""
    snapshot_dir = new_scratch_path(spark, "snapshot")
    return snapshot.load_snapshot(Sources.from_folder(spark, data_dir), snapshot_dir)


def source_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and codes that have no match in the table they reference."""
    return sources.count_orphan_keys(Sources.from_folder(spark, data_dir))


def source_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with conflicting records for the same history version."""
    return sources.find_version_conflicts(Sources.from_folder(spark, data_dir))


def approx_recording_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly percentiles of the recording delay for job changes and registrations."""
    return sources.recording_delay_percentiles(Sources.from_folder(spark, data_dir))


def placeholder_value_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are frequent enough to be considered placeholders."""
    return sources.find_placeholder_values(Sources.from_folder(spark, data_dir))


def _build_rosters(
    spark: SparkSession, data_dir: str, as_of: datetime, term: str
) -> tuple[DataFrame, DataFrame]:
    tables = Sources.from_folder(spark, data_dir)
    return workforce_roster(tables, as_of, term), student_roster(tables, term)
