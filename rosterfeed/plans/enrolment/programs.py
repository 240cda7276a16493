"""Student transitions between programs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.operators.timeline import Timeline, latest
from rosterfeed.plans.students.population import (
    ACTIVE_CURRICULUM_STATUS,
    LISTED_PROGRAMS,
)
from rosterfeed.sources.catalog import Sources, per_person


def program_switches(
    sources: Sources, programs: Sequence[str] = LISTED_PROGRAMS
) -> DataFrame:
    """Count switches between active programs, with their direction relative to `programs`."""
    was_listed, is_listed = (
        F.col(col_name).isin(*programs) for col_name in ("from_program", "to_program")
    )
    direction = (
        F.when(was_listed & is_listed, "within")
        .when(is_listed, "in")
        .when(was_listed, "out")
        .otherwise("outside")
    )
    return (
        _program_transitions(sources)
        .filter(F.col("from_program") != F.col("to_program"))
        .groupBy("from_program", "to_program")
        .agg(F.count("*").alias("switches"), F.count_distinct("pidm").alias("people"))
        .withColumn("direction", direction)
    )


@per_person("curricula")
def _program_transitions(sources: Sources) -> DataFrame:
    active_df = sources.table(
        "curricula", F.col("cact_code") == ACTIVE_CURRICULUM_STATUS
    ).dropna()
    versions_df = (
        sources.placement.gather(active_df, ["pidm"])
        .groupBy("pidm", F.to_date("activity_date").alias("day"), "seqno")
        .agg(F.min("program_code").alias("to_program"))
    )
    timeline = sources.placement.timeline(
        Timeline(["pidm"], "day", ["seqno"], sliced=True)
    )
    return timeline.before(versions_df, from_program=latest(F.col("to_program")))
