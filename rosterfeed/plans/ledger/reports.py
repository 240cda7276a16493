"""Handshake health reports: token coverage, the conversion funnel and pending requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.times import (
    EPOCH,
    timestamp_literal,
    seconds_between,
    whole_seconds_between,
)
from rosterfeed.operators.intervals import interval_steps, segment_by_depth
from rosterfeed.operators.joins import join_splittable, union_all
from rosterfeed.operators.placement import PartitionStrategy, run_per_key
from rosterfeed.operators.timeline import Timeline, as_of_join, total
from rosterfeed.operators.versions import top_n_per_key
from rosterfeed.plans.ledger.calls import (
    CHECK,
    REGISTER,
    DEFAULT_TTL_POLICY,
    STATE_TIMELINE,
    TtlPolicy,
    filter_calls,
    distinct_calls,
    grant_calls,
)

HANDSHAKE_TIMEOUT = timedelta(minutes=10)


def token_coverage_intervals(
    ledger: DataFrame, ttl_policy: TtlPolicy = DEFAULT_TTL_POLICY
) -> DataFrame:
    """Return the alternating intervals with and without an active token, with request counts."""
    timeline = Timeline([], "moment", sliced=True)
    tokens = ledger.dropna(subset=["access_token", "expire_dt"]).withColumn(
        "granted_at", F.col("expire_dt") - F.lit(ttl_policy.token)
    )
    requests = ledger.select(
        F.col("entered_dt").alias("moment"), F.lit(1).alias("requests")
    )
    steps = union_all(
        [interval_steps(tokens, timeline, "granted_at", "expire_dt"), requests.dropna()]
    )
    return (
        segment_by_depth(steps, timeline, lambda depth: depth > 0, ["requests"])
        .dropna(subset=["stretch_end"])
        .select(
            "stretch_start", "stretch_end", F.col("label").alias("covered"), "requests"
        )
    )


def find_blocked_states(
    ledger: DataFrame, ttl_policy: TtlPolicy = DEFAULT_TTL_POLICY
) -> DataFrame:
    """Find states whose checks and grants cannot succeed because multiple rows are pending.

    `clears_after` is when all but one of those rows are due to be purged, or null if never.
    """
    pending = ledger.filter(F.isnull("access_token")).dropna(subset=["state_code"])
    counts = pending.groupBy("state_code").agg(F.count("*").alias("pending_rows"))
    latest_pending = top_n_per_key(
        pending, ["state_code"], [F.desc_nulls_first("entered_dt")], count=2
    )
    unblock_times = latest_pending.groupBy("state_code").agg(
        (F.min("entered_dt") + F.lit(ttl_policy.retention)).alias("clears_after")
    )
    return counts.filter(F.col("pending_rows") > 1).join(unblock_times, "state_code")


def handshake_funnel(calls: DataFrame) -> DataFrame:
    """Count the states registered, then checked, then granted, by day of first registration."""
    registered = (
        filter_calls(calls, REGISTER)
        .dropna(subset=["state_code"])
        .groupBy("state_code")
        .agg(F.min("called_at").alias("start"))
        .withColumn("reached", F.col("start"))
    )
    checked = _advance_funnel_stage(registered, filter_calls(calls, CHECK))
    granted = _advance_funnel_stage(checked, grant_calls(calls))

    start_day = F.to_date("start").alias("start_day")
    stages = {"registered": registered, "checked": checked, "granted": granted}
    daily_counts = (
        union_all(
            df.select(start_day, F.col("reached").alias(name))
            for name, df in stages.items()
        )
        .groupBy("start_day")
        .agg(*(F.count(name).alias(name) for name in stages))
    )
    # Rank wait times on a timeline, because `median` would hold all of a day's values in memory.
    wait_time = (timestamp_literal(EPOCH) + (F.col("reached") - F.col("start"))).alias(
        "wait"
    )
    timeline = Timeline(["start_day"], "wait", sliced=True)
    ranked = timeline.through(
        granted.groupBy(start_day, wait_time).count(), rank=total(F.col("count"))
    )
    wait_seconds = seconds_between(timestamp_literal(EPOCH), F.col("wait"))
    lower_median = F.min(F.when(2 * F.col("rank") >= F.col("granted"), wait_seconds))
    upper_median = F.min(F.when(2 * F.col("rank") > F.col("granted"), wait_seconds))
    waits = union_all([ranked, daily_counts.select("start_day")])
    return (
        join_splittable(waits, daily_counts, ["start_day"])
        .groupBy(*daily_counts.columns)
        .agg(((lower_median + upper_median) / 2).cast("double").alias("median_seconds"))
    )


def handshake_outcomes(
    calls: DataFrame, timeout: timedelta = HANDSHAKE_TIMEOUT
) -> DataFrame:
    """Match each request to its state's first grant within `timeout`, or mark it as timed out."""
    requested_at = F.col("called_at")
    answered_at = F.col("answered_at")
    within_timeout = answered_at <= requested_at + F.lit(timeout)
    return run_per_key(calls, "state_code", _with_next_grant).select(
        "call_id",
        "state_code",
        requested_at.alias("registered_at"),
        F.when(within_timeout, "granted").otherwise("timed_out").alias("outcome"),
        F.when(within_timeout, F.col("fulfil_call_id")).alias("fulfil_call_id"),
        F.when(within_timeout, whole_seconds_between(requested_at, answered_at)).alias(
            "wait_seconds"
        ),
    )


def _with_next_grant(calls: DataFrame, placement: PartitionStrategy) -> DataFrame:
    grants = (
        grant_calls(calls)
        .groupBy("state_code", "called_at")
        .agg(F.min("call_id").alias("fulfil_call_id"))
        .withColumn("answered_at", F.col("called_at"))
    )
    requests = distinct_calls(calls, REGISTER).dropna()
    return as_of_join(requests, grants, placement.timeline(STATE_TIMELINE).reversed())


def _advance_funnel_stage(previous_stage: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the time of each state's first call at or after it reached the previous stage."""
    joined = join_splittable(
        calls.select("state_code", "called_at"), previous_stage, ["state_code"]
    )
    return (
        joined.filter(F.col("called_at") >= F.col("reached"))
        .groupBy("state_code", "start")
        .agg(F.min("called_at").alias("reached"))
    )
