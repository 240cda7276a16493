"""Workforce headcount on the first of each month, computed in one pass over the job history.

The months in which a job version is active are encoded as an integer bitmask. Bitmasks are exploded
only after the last large shuffle, so the cost is nearly independent of the number of months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.times import month_number, month_start, next_month_number
from rosterfeed.operators.intervals import with_validity
from rosterfeed.operators.joins import join_splittable
from rosterfeed.plans.history.jobs import JOB_TIMELINE, filter_dated_jobs
from rosterfeed.plans.steps import step
from rosterfeed.plans.workforce.assignments import (
    JOB_KEY,
    PRIMARY,
    DEFAULT_JOB_RULES,
    JobRules,
    feed_contracts,
)
from rosterfeed.sources.catalog import Sources, per_person
from rosterfeed.sources.tables import overwrite_day_partitions

MONTHS_PER_BLOCK = 62


def monthly_headcount(
    sources: Sources,
    first_month: date,
    last_month: date,
    rules: JobRules = DEFAULT_JOB_RULES,
) -> DataFrame:
    """Count people, jobs and primary job holders per organisation at the start of each month."""
    months = _month_range(first_month, last_month)
    person_keys = ["orgn_code", "block", "pidm"]
    job_keys = [*person_keys, "posn", "suff"]
    bitmasks_df = (
        _assigned_months(sources, months, rules)
        .groupingSets([person_keys, job_keys], *job_keys)
        .agg(F.bit_or("any").alias("any"), F.bit_or("primary").alias("primary"))
    )
    bit, is_person = F.col("bit"), F.isnull("posn")
    counts_df = (
        bitmasks_df.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(MONTHS_PER_BLOCK - 1)))
        )
        .filter(F.getbit("any", bit) == 1)
        .groupBy((F.col("block") + bit).alias("month"), "orgn_code")
        .agg(
            F.count_if(is_person).alias("people"),
            F.count_if(~is_person).alias("job_count"),
            F.count_if(is_person & (F.getbit("primary", bit) == 1)).alias(
                "primary_people"
            ),
        )
    )
    return counts_df.select(
        month_start(F.col("month")).alias("month_start"), *counts_df.columns[1:]
    )


def backfill_headcount(
    sources: Sources,
    path: str,
    first_month: date,
    last_month: date,
    rules: JobRules = DEFAULT_JOB_RULES,
) -> DataFrame:
    """Overwrite only the headcount partitions in the month range and return the full table."""
    with step("backfill headcount"):
        counts_df = monthly_headcount(sources, first_month, last_month, rules)
        partition_dates = [
            date(month // 12, month % 12 + 1, 1)
            for month in _month_range(first_month, last_month)
        ]
        overwrite_day_partitions(counts_df, path, "month_start", partition_dates)
        return (
            sources.spark.read.schema(counts_df.schema)
            .parquet(path)
            .select(*counts_df.columns)
        )


def _month_range(first_month: date, last_month: date) -> range:
    months = range(month_number(first_month), month_number(last_month) + 1)
    if not months:
        raise ValueError(
            f"the first month, {first_month}, is after the last, {last_month}"
        )
    return months


@per_person("jobs")
def _assigned_months(sources: Sources, months: range, rules: JobRules) -> DataFrame:
    """Build month bitmasks per job version and block, for any and for primary assignments."""

    def stop_month(end_col: str) -> Column:
        return F.coalesce(next_month_number(F.col(end_col)), F.lit(months.stop))

    versions_df = with_validity(
        filter_dated_jobs(sources), sources.placement.timeline(JOB_TIMELINE)
    )
    intervals_df = versions_df.filter(rules.accepts()).select(
        *JOB_KEY,
        F.col("orgn_code_ts").alias("orgn_code"),
        next_month_number(F.col("effective_date")).alias("start"),
        stop_month("valid_to").alias("stop"),
    )
    contract_stop = stop_month("end_date")
    contracts_df = (
        feed_contracts(sources)
        .groupBy(*JOB_KEY)
        .agg(
            F.max(contract_stop).alias("any_stop"),
            F.max(
                F.when(F.col("contract_type") == PRIMARY, contract_stop).otherwise(0)
            ).alias("primary_stop"),
        )
    )
    job_blocks_df = _explode_month_blocks(
        sources.placement.join(intervals_df, contracts_df, JOB_KEY), months
    )
    joined_df = join_splittable(
        job_blocks_df, _valid_months(sources, months), ["orgn_code", "block"]
    )

    def bitmask_until(stop_col: str) -> Column:
        return _bits(F.col("start"), F.least("stop", stop_col)).bitwiseAND(
            F.col("valid")
        )

    assigned_df = joined_df.withColumns(
        {"any": bitmask_until("any_stop"), "primary": bitmask_until("primary_stop")}
    )
    return assigned_df.filter(F.col("any") != 0)


def _valid_months(sources: Sources, months: range) -> DataFrame:
    versions_df = sources.codes("ORGN").select(
        F.col("code").alias("orgn_code"),
        next_month_number(F.col("eff_date")).alias("start"),
        next_month_number(F.col("nchg_date")).alias("stop"),
    )
    valid_mask = F.bit_or(_bits(F.col("start"), F.col("stop"))).alias("valid")
    return (
        _explode_month_blocks(versions_df.dropna(), months)
        .groupBy("orgn_code", "block")
        .agg(valid_mask)
    )


def _explode_month_blocks(df: DataFrame, months: range) -> DataFrame:
    """Explode each row into one row per `block`, identified by the block's first month number."""
    return df.withColumn(
        "block", F.explode(F.lit(list(months[::MONTHS_PER_BLOCK])))
    ).withColumn("stop", F.least("stop", F.lit(months.stop)))


def _bits(start: Column, stop: Column) -> Column:
    """Encode the months in [`start`, `stop`) as a bitmask relative to the row's block."""

    def bitmask_before(month: Column) -> Column:
        num_bits = F.least(
            F.greatest(month - F.col("block"), F.lit(0)), F.lit(MONTHS_PER_BLOCK)
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), num_bits) - 1

    return bitmask_before(stop).bitwiseAND(F.bitwise_not(bitmask_before(start)))
