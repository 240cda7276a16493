"""Determine when open assignments will leave the feed, based on future-dated records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.times import timestamp_literal, is_open_at
from rosterfeed.operators.intervals import interval_steps, sweep_line, with_validity
from rosterfeed.operators.joins import join_splittable
from rosterfeed.operators.timeline import Timeline
from rosterfeed.plans.history.jobs import JOB_TIMELINE, filter_dated_jobs
from rosterfeed.plans.workforce.assignments import (
    JOB_KEY,
    DEFAULT_JOB_RULES,
    JobRules,
    feed_contracts,
)
from rosterfeed.sources.catalog import Sources, per_person
from rosterfeed.sources.scratch import materialize

# Sentinel end date for open-ended records.
OPEN_END_DATE = datetime(2099, 12, 31)


@per_person("jobs", "job_contracts")
def upcoming_exits(
    sources: Sources, as_of: datetime, rules: JobRules = DEFAULT_JOB_RULES
) -> DataFrame:
    """Return the next exit time and reason for each job with an open assignment at `as_of`.

    A job exits when it first has no open assignment, even if it becomes eligible again later.
    Both columns are null if there is no exit before `OPEN_END_DATE`.
    """
    placement = sources.placement
    as_of_ts = timestamp_literal(as_of)
    exit_at = F.col("exit_at")
    versions = with_validity(
        filter_dated_jobs(sources), placement.timeline(JOB_TIMELINE)
    )
    versions = materialize(versions.filter(is_open_at(F.col("valid_to"), as_of_ts)))

    max_end_date = F.max(F.coalesce("end_date", timestamp_literal(datetime.max))).alias(
        "contract_end"
    )
    contracts = feed_contracts(sources).groupBy(*JOB_KEY).agg(max_end_date)
    jobs = (
        _with_eligibility_end(sources, versions.filter(rules.accepts()), as_of)
        .join(contracts.filter(F.col("contract_end") > as_of_ts), JOB_KEY)
        .withColumn("exit_at", F.least("placed_until", "contract_end"))
    )
    in_effect_at_exit = (F.col("effective_date") <= exit_at) & is_open_at(
        F.col("valid_to"), exit_at
    )
    has_status = rules.accepts_status()
    reason = (
        F.when(F.count_if(has_status) == 0, "status")
        .when(F.count_if(has_status & rules.accepts_class()) == 0, "class")
        .when(F.col("placed_until") == exit_at, "organisation")
        .otherwise("contract_ended")
    )
    has_exit = exit_at < timestamp_literal(OPEN_END_DATE)
    return (
        placement.join(versions, jobs, JOB_KEY)
        .filter(in_effect_at_exit)
        .groupBy(*JOB_KEY, "exit_at", "placed_until")
        .agg(F.when(has_exit, reason).alias("reason"))
        .select(*JOB_KEY, F.when(has_exit, exit_at).alias("exit_at"), "reason")
    )


def _with_eligibility_end(
    sources: Sources, eligible_versions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return jobs eligible in a valid organisation at `as_of`, with the time that period ends."""
    organisations = sources.codes("ORGN").select(
        F.col("code").alias("orgn_code_ts"), "eff_date", "nchg_date"
    )
    intervals = join_splittable(
        eligible_versions, organisations.dropna(), ["orgn_code_ts"]
    ).select(
        *JOB_KEY,
        F.greatest("effective_date", "eff_date", timestamp_literal(as_of)).alias(
            "start"
        ),
        F.least("valid_to", "nchg_date").alias("end"),
    )
    timeline = sources.placement.timeline(Timeline(JOB_KEY, "moment", sliced=True))
    intervals = sources.placement.gather(
        intervals.filter(F.col("start") < F.col("end")), JOB_KEY
    )
    depths_by_job = sweep_line(
        interval_steps(intervals, timeline, "start", "end"), timeline
    ).groupBy(*JOB_KEY)
    first_gap = F.min(F.when(F.col("depth") == 0, F.col("moment"))).alias(
        "placed_until"
    )
    eligible_periods = depths_by_job.agg(
        first_gap, F.min("moment").alias("placed_from")
    )
    return eligible_periods.filter(F.col("placed_from") == timestamp_literal(as_of))
