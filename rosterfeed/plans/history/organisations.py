"""Organisation validity history and hierarchy.

Organisations come from the code table, so neither their number nor the number of versions per
organisation grows with the number of people.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.ordering import timestamp_desc_key, smallest_first
from rosterfeed.functions.times import is_in_interval
from rosterfeed.operators.graph import find_ancestors
from rosterfeed.operators.intervals import interval_steps, segment_by_depth
from rosterfeed.operators.joins import join_splittable, union_all
from rosterfeed.operators.timeline import Timeline, latest
from rosterfeed.operators.versions import top_n_per_key
from rosterfeed.plans.history.jobs import filter_dated_jobs
from rosterfeed.plans.records import organisations_at
from rosterfeed.plans.workforce.assignments import JOB_KEY, open_assignments
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.scratch import materialize

_ORG_CODE_TIMELINE = Timeline(["code"], "moment")


def department_periods(sources: Sources) -> DataFrame:
    """Split each organisation's validity intervals into non-overlapping periods.

    `matches` counts the versions valid in a period, and `department` is the title of the one with
    the latest start date. A point-in-time join to this table matches at most one row, so it needs
    no deduplication afterwards.
    """
    versions_df = _organisation_versions(sources)
    boundaries_df = (
        interval_steps(versions_df, _ORG_CODE_TIMELINE, "eff_date", "nchg_date")
        .drop("step")
        .distinct()
    )
    periods_df = _ORG_CODE_TIMELINE.reversed().before(
        boundaries_df, period_end=latest(F.col("moment"))
    )
    sort_key = F.struct(timestamp_desc_key("eff_date"), smallest_first("title"))
    return materialize(
        periods_df.join(versions_df, "code")
        .filter(is_in_interval(F.col("moment"), F.col("eff_date"), F.col("nchg_date")))
        .groupBy("code", F.col("moment").alias("period_start"), "period_end")
        .agg(
            F.min_by("title", sort_key).alias("department"),
            F.count("*").alias("matches"),
        )
    )


def with_department(jobs_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Add the `department` valid at each row's effective date, and its `matches` count."""
    in_period = is_in_interval(
        F.col("effective_date"), F.col("period_start"), F.col("period_end")
    )
    return jobs_df.join(
        periods_df, (F.col("orgn_code_ts") == F.col("code")) & in_period, "left"
    ).select(
        *jobs_df.columns, "department", F.coalesce("matches", F.lit(0)).alias("matches")
    )


def department_at_effective_date(sources: Sources) -> DataFrame:
    """Return job versions that have an organisation, with its title as of their effective date."""
    versions_df = (
        filter_dated_jobs(sources)
        .select(*JOB_KEY, "effective_date", "orgn_code_ts")
        .dropna()
    )
    return with_department(versions_df.distinct(), department_periods(sources))


def audit_validity_intervals(sources: Sources) -> DataFrame:
    """Find gaps and overlaps in organisation validity and count the job versions dated in each."""
    events_df = interval_steps(
        _organisation_versions(sources), _ORG_CODE_TIMELINE, "eff_date", "nchg_date"
    )
    segments_df = segment_by_depth(
        events_df,
        _ORG_CODE_TIMELINE,
        lambda depth: F.when(depth == 0, "gap").when(depth > 1, "overlap"),
    )
    issues_df = materialize(
        segments_df.dropna(subset=["label", "stretch_end"]).select(
            F.col("code").alias("orgn_code"),
            "stretch_start",
            "stretch_end",
            F.col("label").alias("problem"),
        )
    )
    jobs_df = sources.table("jobs").select(
        *JOB_KEY, "effective_date", F.col("orgn_code_ts").alias("orgn_code")
    )
    in_segment = is_in_interval(
        F.col("effective_date"), F.col("stretch_start"), F.col("stretch_end")
    )
    affected_df = (
        join_splittable(jobs_df, issues_df, ["orgn_code"]).filter(in_segment).distinct()
    )
    return (
        union_all([issues_df, affected_df])
        .groupBy(*issues_df.columns)
        .agg(F.count("effective_date").alias("job_versions"))
    )


def headcount_rollup(sources: Sources, as_of: datetime) -> DataFrame:
    """Count distinct people per organisation, both directly assigned and across its subtree."""
    latest_first = [F.desc("eff_date"), F.asc_nulls_last("parent_code")]
    orgs_df = top_n_per_key(
        organisations_at(sources, as_of), ["orgn_code"], latest_first
    )
    valid_parents_df = orgs_df.select(F.col("orgn_code").alias("parent_code"))
    ancestors_df = find_ancestors(
        orgs_df.join(valid_parents_df, "parent_code", "semi"),
        "orgn_code",
        "parent_code",
    )
    self_links_df = orgs_df.select("orgn_code", F.col("orgn_code").alias("ancestor"))

    # People with the same set of organisations roll up identically, so explode one row per set.
    org_sets_df = (
        open_assignments(sources, as_of)
        .groupBy("pidm")
        .agg(F.array_sort(F.collect_set("orgn_code")).alias("units"))
        .groupBy("units")
        .agg(F.min("pidm").alias("team"), F.count("*").alias("people"))
        .select("team", "people", F.explode("units").alias("orgn_code"))
    )
    rolled_up_df = (
        join_splittable(
            org_sets_df, ancestors_df.unionByName(self_links_df), ["orgn_code"]
        )
        .groupBy("ancestor", "team", "people")
        .agg(F.bool_or(F.col("ancestor") == F.col("orgn_code")).alias("own"))
        .withColumnRenamed("ancestor", "orgn_code")
    )
    return (
        union_all([orgs_df.select("orgn_code"), ancestors_df, rolled_up_df])
        .groupBy("orgn_code")
        .agg(
            F.count("ancestor").cast("int").alias("ancestors"),
            F.sum(F.when(F.col("own"), F.col("people")).otherwise(0)).alias(
                "own_people"
            ),
            F.sum(F.coalesce("people", F.lit(0))).alias("total_people"),
        )
    )


def _organisation_versions(sources: Sources) -> DataFrame:
    return sources.codes("ORGN").filter(F.col("eff_date") < F.col("nchg_date"))
