"""Predefined student queries over a directory of source tables. Outputs go to scratch space."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterfeed.plans.defaults import AS_OF, TERM, create_scratch_table, next_term
from rosterfeed.plans.deltas import write_delta
from rosterfeed.plans.students import contacts, diagnostics, feed, population, roster
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.feeds import FeedDelivery
from rosterfeed.sources.scratch import new_scratch_path
from rosterfeed.sources.tables import StoredTable


def latest_curriculum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's latest active curriculum among the listed programs."""
    return population.latest_curriculum(Sources.from_folder(spark, data_dir))


def active_students(spark: SparkSession, data_dir: str, term: str = TERM) -> DataFrame:
    """Return students whose latest record from `term` onward is active."""
    return population.active_students(Sources.from_folder(spark, data_dir), term)


def latest_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's latest active admissions email, cell phone and mailing phone."""
    sources = Sources.from_folder(spark, data_dir)
    people = sources.table("persons").select("pidm")
    return contacts.with_latest_contacts(people, contacts.feed_contacts(sources))


def mailing_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's mailing address, coalesced across local, mailing and permanent types."""
    sources = Sources.from_folder(spark, data_dir)
    people = sources.table("persons").select("pidm")
    return contacts.with_mailing_address(people, contacts.feed_addresses(sources))


def current_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current address per person and address type."""
    return contacts.current_addresses(Sources.from_folder(spark, data_dir))


def student_roster_build(
    spark: SparkSession, data_dir: str, term: str | None = TERM
) -> DataFrame:
    """Build the student table and read it back."""
    table = create_scratch_table(spark, "student-roster")
    return feed.build_student_table(Sources.from_folder(spark, data_dir), table, term)


def student_feed_export(
    spark: SparkSession, data_dir: str, term: str | None = TERM
) -> DataFrame:
    """Build and export the roster, and return the written lines."""
    return _build_and_export_feed(spark, data_dir, term).lines


def student_feed_readback(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, term: str | None = TERM
) -> DataFrame:
    """Export the feed, then read its files back into typed columns."""
    path = _build_and_export_feed(spark, data_dir, term).path
    return feed.read_student_feed(
        spark, path, new_scratch_path(spark, "quarantine"), as_of.year
    )


def student_feed_run(spark: SparkSession, data_dir: str, term: str = TERM) -> DataFrame:
    """Roll the feed over to the next term, export it in a separate call and return the lines."""
    sources = Sources.from_folder(spark, data_dir)
    table = create_scratch_table(spark, "student-roster")
    folder = new_scratch_path(spark, "student-feed")
    feed.build_student_table(sources, table, term)
    feed.export_student_feed(table, folder)
    feed.build_student_table(sources, table, next_term(term))
    return feed.export_student_feed(StoredTable(spark, table.path), folder).lines


def student_feed_delta(
    spark: SparkSession, data_dir: str, term: str = TERM
) -> DataFrame:
    """Return the sign-on IDs added, removed or changed between `term` and the next term."""
    sources = Sources.from_folder(spark, data_dir)
    before, after = (
        roster.student_roster(sources, term_code)
        for term_code in (term, next_term(term))
    )
    return write_delta(before, after, "udcid", create_scratch_table(spark, "delta"))


def student_exclusion_reasons(
    spark: SparkSession, data_dir: str, term: str = TERM
) -> DataFrame:
    """Return the first exclusion reason, or `included`, for each person with a curriculum."""
    return diagnostics.exclusion_reasons(Sources.from_folder(spark, data_dir), term)


def students_missed_by_term_floor(
    spark: SparkSession, data_dir: str, term: str = TERM
) -> DataFrame:
    """Return registered, active students excluded because their latest record predates `term`."""
    return diagnostics.find_missed_by_term_floor(
        Sources.from_folder(spark, data_dir), term
    )


def curriculum_order_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people whose latest curriculum differs between numeric and lexical ordering."""
    return diagnostics.find_curriculum_order_discrepancies(
        Sources.from_folder(spark, data_dir)
    )


def truncated_phone_numbers(
    spark: SparkSession, data_dir: str, term: str = TERM
) -> DataFrame:
    """Return student phone numbers that are omitted, truncated or malformed in the feed."""
    return diagnostics.find_malformed_phones(Sources.from_folder(spark, data_dir), term)


def _build_and_export_feed(
    spark: SparkSession, data_dir: str, term: str | None
) -> FeedDelivery:
    table = create_scratch_table(spark, "student-roster")
    feed.build_student_table(Sources.from_folder(spark, data_dir), table, term)
    return feed.export_student_feed(table, new_scratch_path(spark, "student-feed"))
