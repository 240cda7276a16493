"""Job change history: validity intervals, department transfers and retroactive changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.ordering import timestamp_desc_key
from rosterfeed.functions.times import timestamp_literal
from rosterfeed.operators.changes import changed_keys, classify_change
from rosterfeed.operators.intervals import with_validity
from rosterfeed.operators.joins import join_splittable
from rosterfeed.operators.timeline import Timeline, latest
from rosterfeed.plans.workforce.assignments import (
    JOB_KEY,
    JOB_DETAIL_COLUMNS,
    JOB_VERSION_COLUMNS,
    DEFAULT_JOB_RULES,
    JobRules,
)
from rosterfeed.sources.catalog import Sources, per_person

JOB_TIMELINE = Timeline(JOB_KEY, "effective_date", sliced=True)


def filter_dated_jobs(sources: Sources) -> DataFrame:
    """Return job rows with no nulls in the job key or effective date."""
    return sources.table("jobs").dropna(subset=[*JOB_KEY, "effective_date"])


@per_person("jobs")
def validity_intervals(sources: Sources) -> DataFrame:
    """Return each distinct job version with its validity interval; `valid_to` is exclusive."""
    deduplicated_df = sources.placement.distinct(
        filter_dated_jobs(sources).select(*JOB_VERSION_COLUMNS), JOB_KEY
    )
    versions_df = with_validity(
        deduplicated_df, sources.placement.timeline(JOB_TIMELINE)
    )
    return versions_df.select(
        *JOB_KEY,
        F.col("version_no").cast("int"),
        F.col("effective_date").alias("valid_from"),
        "valid_to",
        *JOB_DETAIL_COLUMNS,
    )


def department_transfers(sources: Sources) -> DataFrame:
    """Count yearly job transfers between organisations, using the last row recorded per date."""
    return (
        _find_transfers(sources)
        .groupBy(F.year("effective_date").alias("move_year"), "from_orgn", "to_orgn")
        .agg(F.count("*").alias("moves"), F.count_distinct("pidm").alias("people"))
    )


@per_person("jobs")
def _find_transfers(sources: Sources) -> DataFrame:
    jobs_df = sources.placement.gather(
        filter_dated_jobs(sources).dropna(subset=["orgn_code_ts"]), JOB_KEY
    )
    sort_key = F.struct(
        F.isnull("activity_date"), timestamp_desc_key("activity_date"), "orgn_code_ts"
    )
    job_orgs_df = jobs_df.groupBy(*JOB_KEY, "effective_date").agg(
        F.min(sort_key)["orgn_code_ts"].alias("to_orgn")
    )
    transitions_df = sources.placement.timeline(JOB_TIMELINE).before(
        job_orgs_df, from_orgn=latest(F.col("to_orgn"))
    )
    return transitions_df.filter(F.col("from_orgn") != F.col("to_orgn"))


def retroactive_changes(
    sources: Sources, as_of: datetime, rules: JobRules = DEFAULT_JOB_RULES
) -> DataFrame:
    """Find jobs that a run at `as_of` misreported because of late-arriving, back-dated rows."""
    effective_date = F.col("effective_date")
    recorded_at = F.col("activity_date")
    cutoff = timestamp_literal(as_of)
    known_at_cutoff = recorded_at.isNull() | (recorded_at <= cutoff)
    jobs_df = filter_dated_jobs(sources).filter(effective_date <= cutoff)
    # Only the few jobs with a late-arriving row can differ, so only those are compared.
    job_dates_df = jobs_df.groupBy(*JOB_KEY).agg(
        F.max(F.when(known_at_cutoff, effective_date)).alias("date_then"),
        F.max(effective_date).alias("date_now"),
        F.min(F.when(~known_at_cutoff, recorded_at)).alias("first_recorded"),
    )
    eligible_df = jobs_df.filter(rules.accepts())
    compared_df = (
        join_splittable(
            eligible_df, job_dates_df.dropna(subset=["first_recorded"]), JOB_KEY
        )
        .groupBy(*JOB_KEY, "first_recorded", *JOB_DETAIL_COLUMNS)
        .agg(
            F.bool_or(
                known_at_cutoff & effective_date.eqNullSafe(F.col("date_then"))
            ).alias("in_before"),
            F.bool_or(effective_date == F.col("date_now")).alias("in_after"),
        )
    )
    finding = classify_change("missed", "wrongly_active", "changed").alias("finding")
    return changed_keys(compared_df, [*JOB_KEY, "first_recorded"]).select(
        *JOB_KEY, finding, "first_recorded"
    )
