"""Workforce feed diagnostics: exclusion reasons, ambiguous lookups and rule change impact."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterfeed.functions.times import timestamp_literal, is_open_at
from rosterfeed.operators.joins import flag_matches, join_splittable, union_all
from rosterfeed.operators.lookups import find_ambiguous_matches
from rosterfeed.plans.records import organisations_at, sign_on_ids
from rosterfeed.plans.workforce.assignments import (
    JOB_KEY,
    PRIMARY,
    DEFAULT_JOB_RULES,
    JobRules,
    feed_contracts,
    open_assignments,
    job_versions_at,
)
from rosterfeed.plans.workforce.lookups import LOOKUPS, all_lookups, current_id_mapping
from rosterfeed.plans.workforce.members import workforce_members
from rosterfeed.sources.catalog import Sources, per_person
from rosterfeed.sources.scratch import materialize

# Employee classes for temporary staff, and the stricter rules the feed used previously.
TEMPORARY_CLASSES = ("TB", "TF", "TM")
EARLIER_RULES = {
    "suffix_00_only": JobRules(suffixes=("00",)),
    "no_temporary": JobRules(
        excluded_classes=DEFAULT_JOB_RULES.excluded_classes + TEMPORARY_CLASSES
    ),
    "status_a_only": JobRules(statuses=("A",)),
}


def exclusion_reasons(
    sources: Sources, as_of: datetime, rules: JobRules = DEFAULT_JOB_RULES
) -> DataFrame:
    """Return the first eligibility check that each job fails, or `included` if it passes all."""
    reason = (
        F.when(~F.col("in_effect"), "not_in_effect")
        .when(~F.col("has_status"), "status")
        .when(~F.col("has_class"), "class")
        .when(~rules.accepts_suffix(), "suffix")
        .when(~F.col("has_organisation"), "organisation")
        .when(~F.col("has_contract"), "no_contract")
        .when(~F.col("open"), "contract_ended")
    )
    job_reasons = _eligibility_flags(sources, as_of, rules).select(
        *JOB_KEY, "primary", reason.alias("reason")
    )
    jobs = materialize(
        join_splittable(job_reasons, sign_on_ids(sources), ["pidm"], "left")
    )
    included_primary_jobs = jobs.filter(F.isnull("reason") & F.col("primary"))
    suppression_reason = F.when(
        F.col("loaded") & ~F.col("primary"), "secondary_suppressed"
    )
    return flag_matches(jobs, included_primary_jobs, ["pers_net_id"], "loaded").select(
        *JOB_KEY,
        F.coalesce("reason", suppression_reason, F.lit("included")).alias("reason"),
    )


@per_person("jobs")
def _eligibility_flags(sources: Sources, as_of: datetime, rules: JobRules) -> DataFrame:
    """Return one row per job with a flag per check, true if any version or contract passes it."""
    jobs = sources.table("jobs").dropna(subset=JOB_KEY)
    valid_orgs = organisations_at(sources, as_of).select(
        F.col("orgn_code").alias("orgn_code_ts")
    )
    current_versions = job_versions_at(sources, as_of)
    has_status_and_class = rules.accepts_status() & rules.accepts_class()
    version_flags = flag_matches(
        current_versions, valid_orgs, ["orgn_code_ts"], "placed"
    ).select(
        *JOB_KEY,
        F.lit(True).alias("in_effect"),
        rules.accepts_status().alias("has_status"),
        has_status_and_class.alias("has_class"),
        (has_status_and_class & F.col("placed")).alias("has_organisation"),
    )
    is_open = is_open_at(F.col("end_date"), timestamp_literal(as_of))
    contract_flags = feed_contracts(sources).select(
        *JOB_KEY,
        F.lit(True).alias("has_contract"),
        is_open.alias("open"),
        (is_open & (F.col("contract_type") == PRIMARY)).alias("primary"),
    )
    all_flags = union_all(
        [
            jobs.select(*JOB_KEY, F.lit(True).alias("is_job")),
            version_flags,
            contract_flags,
        ]
    )
    flag_cols = (name for name in all_flags.columns if name not in JOB_KEY)
    job_flags = all_flags.groupBy(*JOB_KEY).agg(
        *((F.count_if(name) > 0).alias(name) for name in flag_cols)
    )
    return job_flags.filter("is_job")


def find_ambiguous_lookups(sources: Sources, as_of: datetime, term: str) -> DataFrame:
    """Return all ambiguous lookups. Those flagged `on_roster` would fail a strict build."""
    ambiguous = find_ambiguous_matches(all_lookups(sources), "student_id", LOOKUPS)
    person_counts = (
        current_id_mapping(sources)
        .groupBy("student_id")
        .agg(F.count_distinct("pidm").alias("holders"))
    )
    members = workforce_members(sources, as_of, term)
    return flag_matches(
        ambiguous.join(person_counts, "student_id"),
        members,
        ["student_id"],
        "on_roster",
    )


def rule_change_impact(
    sources: Sources,
    as_of: datetime,
    stricter_rules: Mapping[str, JobRules] = EARLIER_RULES,
) -> DataFrame:
    """Count the jobs and people that would drop out of the feed, per rule and organisation."""
    jobs = (
        open_assignments(sources, as_of)
        .groupBy("orgn_code", *JOB_KEY)
        .agg(
            *(
                F.bool_or(rules.accepts()).alias(name)
                for name, rules in stricter_rules.items()
            )
        )
    )
    job_counts = jobs.groupBy("orgn_code", "pidm").agg(
        F.count("*").alias("jobs"),
        *(F.count_if(name).alias(name) for name in stricter_rules),
    )
    counts_by_rule = job_counts.unpivot(
        ["orgn_code", "pidm", "jobs"], list(stricter_rules), "rule_name", "kept"
    )
    # Each window partition has just one row per organisation, so it stays small even for hot keys.
    total_retained_jobs = F.sum("kept").over(Window.partitionBy("pidm", "rule_name"))
    return (
        counts_by_rule.withColumn("leaves", total_retained_jobs == 0)
        .groupBy("rule_name", "orgn_code")
        .agg(
            F.sum("jobs").alias("job_count"),
            F.count("*").alias("people"),
            F.sum(F.col("jobs") - F.col("kept")).alias("jobs_lost"),
            F.count_if("leaves").alias("people_lost"),
        )
    )
