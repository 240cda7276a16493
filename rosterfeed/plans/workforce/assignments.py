"""Job eligibility rules and point-in-time assignment queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.times import timestamp_literal, is_open_at
from rosterfeed.operators.joins import join_splittable
from rosterfeed.plans.records import organisations_at
from rosterfeed.sources.catalog import Sources, per_person

JOB_KEY = ["pidm", "posn", "suff"]
JOB_DETAIL_COLUMNS = ["job_status", "job_desc", "orgn_code_ts", "ecls_code"]
JOB_VERSION_COLUMNS = [*JOB_KEY, "effective_date", *JOB_DETAIL_COLUMNS]

# Contract types that qualify a job for the feed.
PRIMARY, SECONDARY = "P", "S"


@dataclass(frozen=True)
class JobRules:
    """Eligibility rules for job versions.

    The defaults accept jobs that are active or on leave with benefits, exclude retiree and student
    jobs, and allow any suffix. A version with a null employee class is never eligible.
    """

    statuses: tuple[str, ...] = ("A", "B")
    excluded_classes: tuple[str, ...] = ("LR", "S1", "S2")
    suffixes: tuple[str, ...] | None = None

    def accepts_status(self) -> Column:
        return F.col("job_status").isin(*self.statuses)

    def accepts_class(self) -> Column:
        return F.isnotnull("ecls_code") & ~F.col("ecls_code").isin(
            *self.excluded_classes
        )

    def accepts_suffix(self) -> Column:
        return (
            F.lit(True) if self.suffixes is None else F.col("suff").isin(*self.suffixes)
        )

    def accepts(self) -> Column:
        return self.accepts_status() & self.accepts_class() & self.accepts_suffix()


DEFAULT_JOB_RULES = JobRules()


def job_versions_at(sources: Sources, as_of: datetime) -> DataFrame:
    """Return the job versions in effect at `as_of`, keeping all columns and duplicates.

    Eligibility rules are applied after this snapshot, so an ended job cannot fall back to an older
    eligible version.
    """
    return sources.placement.as_of_snapshot(
        sources.table("jobs"), JOB_KEY, "effective_date", as_of
    )


@per_person("jobs")
def jobs_in_effect(
    sources: Sources, as_of: datetime, rules: JobRules = DEFAULT_JOB_RULES
) -> DataFrame:
    """Return each job's eligible version at `as_of`. Tied versions that differ each get a row."""
    return (
        job_versions_at(sources, as_of)
        .filter(rules.accepts())
        .select(*JOB_VERSION_COLUMNS)
        .distinct()
    )


def feed_contracts(sources: Sources) -> DataFrame:
    """Return primary and secondary contracts, including those that have ended."""
    return sources.table(
        "job_contracts", F.col("contract_type").isin(PRIMARY, SECONDARY)
    )


@per_person("jobs", "job_contracts")
def open_assignments(
    sources: Sources, as_of: datetime, rules: JobRules = DEFAULT_JOB_RULES
) -> DataFrame:
    """Join the jobs in effect to their open contract types and valid organisation titles."""
    placement = sources.placement
    jobs = jobs_in_effect(sources, as_of, rules).withColumnsRenamed(
        {"job_desc": "title", "orgn_code_ts": "orgn_code"}
    )
    contracts = feed_contracts(sources).filter(
        is_open_at(F.col("end_date"), timestamp_literal(as_of))
    )
    departments = organisations_at(sources, as_of).select(
        "orgn_code", F.col("title").alias("department")
    )
    # Deduplicate before the joins to limit fan-out; the result then needs no deduplication.
    contract_types = placement.distinct(
        contracts.select(*JOB_KEY, "contract_type"), JOB_KEY
    )
    jobs_with_contracts = placement.join(jobs, contract_types, JOB_KEY)
    return join_splittable(
        jobs_with_contracts, departments.distinct(), ["orgn_code"]
    ).select(
        *JOB_KEY,
        "contract_type",
        "job_status",
        "ecls_code",
        "title",
        "orgn_code",
        "department",
    )
