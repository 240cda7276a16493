"""Reporting chains in the supervisor hierarchy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.operators.graph import find_roots
from rosterfeed.plans.workforce.assignments import DEFAULT_JOB_RULES, job_versions_at
from rosterfeed.sources.catalog import Sources, per_person


def reporting_chains(sources: Sources, as_of: datetime) -> DataFrame:
    """Return the root of each current employee's reporting chain, or null if it reaches a cycle.

    If an employee's jobs list several supervisors, the one with the smallest `pidm` is used.
    """
    return find_roots(
        _employee_supervisors(sources, as_of), "pidm", "supervisor_pidm"
    ).select(
        "pidm",
        "supervisor_pidm",
        F.col("root").alias("top_pidm"),
        F.col("depth").cast("int").alias("chain_length"),
        F.isnull("root").alias("in_loop"),
    )


@per_person("jobs")
def _employee_supervisors(sources: Sources, as_of: datetime) -> DataFrame:
    supervisor = F.min(F.nullif("supervisor_pidm", "pidm")).alias("supervisor_pidm")
    eligible_jobs = job_versions_at(sources, as_of).filter(DEFAULT_JOB_RULES.accepts())
    return eligible_jobs.groupBy("pidm").agg(supervisor)
