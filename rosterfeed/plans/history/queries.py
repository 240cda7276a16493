"""Entry points for history queries on a directory of source tables. Outputs go to scratch space."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rosterfeed.plans.defaults import AS_OF, create_scratch_table
from rosterfeed.plans.history import headcount, jobs, organisations, spells, supervisors
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.scratch import new_scratch_path

FIRST_MONTH = date(2020, 1, 1)


def job_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the job history as validity intervals and read it back."""
    table = create_scratch_table(spark, "job-intervals")
    table.replace(jobs.validity_intervals(Sources.from_folder(spark, data_dir)))
    return table.read()


def job_department_at_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job version with the department title as of its effective date."""
    return organisations.department_at_effective_date(
        Sources.from_folder(spark, data_dir)
    )


def retroactive_job_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find jobs that a past run misreported because of back-dated changes."""
    return jobs.retroactive_changes(Sources.from_folder(spark, data_dir), as_of)


def monthly_headcount_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    since: date = FIRST_MONTH,
) -> DataFrame:
    """Backfill monthly headcount per organisation from `since` to `as_of` and read it back."""
    path = new_scratch_path(spark, "headcount")
    return headcount.backfill_headcount(
        Sources.from_folder(spark, data_dir), path, since, as_of
    )


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's continuous periods of eligible employment."""
    return spells.employment_spells(Sources.from_folder(spark, data_dir))


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count job transfers between organisations per year."""
    return jobs.department_transfers(Sources.from_folder(spark, data_dir))


def primary_contract_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a person holds overlapping primary contracts."""
    return spells.primary_contract_overlaps(Sources.from_folder(spark, data_dir))


def organisation_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in organisation validity intervals."""
    return organisations.audit_validity_intervals(Sources.from_folder(spark, data_dir))


def organisation_headcount_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Roll up workforce headcount through the organisation hierarchy."""
    return organisations.headcount_rollup(Sources.from_folder(spark, data_dir), as_of)


def reporting_chains(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Resolve each employee's supervisor chain to its endpoint."""
    return supervisors.reporting_chains(Sources.from_folder(spark, data_dir), as_of)
