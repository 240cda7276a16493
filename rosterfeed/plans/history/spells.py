"""Per-person job history: continuous employment spells and overlapping primary contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.times import is_open_at
from rosterfeed.operators.intervals import (
    interval_steps,
    merge_interval_steps,
    segment_by_depth,
)
from rosterfeed.operators.timeline import Timeline, latest, total
from rosterfeed.plans.history.jobs import filter_dated_jobs
from rosterfeed.plans.workforce.assignments import (
    JOB_KEY,
    PRIMARY,
    DEFAULT_JOB_RULES,
    JobRules,
)
from rosterfeed.sources.catalog import Sources, per_person


@per_person("jobs")
def employment_spells(
    sources: Sources, rules: JobRules = DEFAULT_JOB_RULES
) -> DataFrame:
    """Return each person's continuous periods with an eligible job, and the gaps between them."""
    effective_date = F.col("effective_date")
    step = F.col("step")
    versions = (
        sources.placement.gather(filter_dated_jobs(sources), ["pidm"])
        .groupBy(*JOB_KEY, effective_date)
        .agg(F.max(F.when(rules.accepts(), 1).otherwise(0)).alias("eligible"))
    )
    changes = (
        _build_timeline(sources, JOB_KEY, "effective_date")
        .before(versions, was=latest(F.col("eligible")))
        .withColumn("step", F.col("eligible") - F.coalesce("was", F.lit(0)))
        .filter(step != 0)
        .withColumn("ends", step < 0)
    )
    # Order starts before ends at the same timestamp so that adjacent intervals merge.
    person_timeline = _build_timeline(
        sources, ["pidm"], "effective_date", "ends", "posn", "suff"
    )
    changes = person_timeline.through(changes, held=total(step))
    is_spell_start = (step > 0) & (F.col("held") == 1)
    spells = (
        person_timeline.through(
            changes, spell_start=latest(F.when(is_spell_start, effective_date))
        )
        .groupBy("pidm", "spell_start")
        .agg(
            F.max(F.when(F.col("held") == 0, effective_date)).alias("spell_end"),
            F.count_distinct("posn", "suff").alias("job_count"),
        )
    )
    numbered_spells = _build_timeline(sources, ["pidm"], "spell_start").before(
        spells, earlier=total(F.lit(1)), last_end=latest(F.col("spell_end"))
    )
    return numbered_spells.select(
        "pidm",
        (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("spell_no"),
        "spell_start",
        "spell_end",
        "job_count",
        F.datediff("spell_start", "last_end").alias("gap_days"),
    )


@per_person("job_contracts")
def primary_contract_overlaps(sources: Sources) -> DataFrame:
    """Return the intervals in which a person has primary contracts for two or more jobs."""
    contracts = (
        sources.table("job_contracts", F.col("contract_type") == PRIMARY)
        .dropna(subset=[*JOB_KEY, "begin_date"])
        .filter(is_open_at(F.col("end_date"), F.col("begin_date")))
    )
    contracts = sources.placement.gather(contracts, ["pidm"])
    job_timeline = _build_timeline(sources, JOB_KEY, "moment")
    person_timeline = _build_timeline(sources, ["pidm"], "moment")
    merged_steps = merge_interval_steps(
        interval_steps(contracts, job_timeline, "begin_date", "end_date"), job_timeline
    )
    overlaps = segment_by_depth(
        merged_steps, person_timeline, lambda job_count: job_count >= 2
    ).filter("label")
    return overlaps.select(
        "pidm",
        F.col("stretch_start").alias("overlap_start"),
        F.col("stretch_end").alias("overlap_end"),
        F.col("peak").alias("most_jobs"),
    )


def _build_timeline(
    sources: Sources, keys: list[str], time_col: str, *tiebreakers: str
) -> Timeline:
    return sources.placement.timeline(
        Timeline(keys, time_col, tiebreakers, sliced=True)
    )
