"""Per-term course loads and the headcount aggregates derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterfeed.operators.timeline import Timeline, as_of_join
from rosterfeed.operators.versions import top_n_per_key
from rosterfeed.plans.records import is_live_registration
from rosterfeed.sources.catalog import Sources, per_person

# Report labels for a rolled-up dimension and for a null value.
ALL, NONE = "ALL", "(none)"

# 2^14 HyperLogLog registers give a standard error of 0.8%; low cardinalities are nearly exact.
SKETCH_BITS = 14

TERM_TIMELINE = Timeline(["pidm"], "term_code")


def live_course_registrations(sources: Sources) -> DataFrame:
    """Return live registrations with a non-null term and course."""
    return sources.table("registrations", is_live_registration()).dropna(
        subset=["term_code", "course_code"]
    )


@per_person("registrations", "student_terms")
def registration_standing(sources: Sources) -> DataFrame:
    """Return course and credit totals per person and term, as-of joined to the student record."""
    course_loads_df = (
        sources.placement.gather(live_course_registrations(sources), ["pidm"])
        .groupBy("pidm", "term_code", "course_code")
        .agg(F.coalesce(F.max("credit_hr"), F.lit(0)).alias("credit_hr"))
        .groupBy("pidm", "term_code")
        .agg(F.count("*").alias("courses"), F.sum("credit_hr").alias("credits"))
    )
    student_terms_df = sources.table("student_terms").select(
        "pidm",
        F.col("term_code_eff").alias("term_code"),
        "term_code_eff",
        "stst_code",
        F.col("coll_code_1").alias("college"),
        "levl_code",
    )
    tiebreakers = [
        F.asc_nulls_last(name) for name in ("stst_code", "college", "levl_code")
    ]
    valid_terms_df = sources.placement.gather(
        student_terms_df.dropna(subset=["term_code"]), ["pidm"]
    )
    return as_of_join(
        course_loads_df,
        top_n_per_key(valid_terms_df, ["pidm", "term_code"], tiebreakers),
        TERM_TIMELINE,
    )


def enrolment_census(standing_df: DataFrame) -> DataFrame:
    """Aggregate students, enrolments and credits over a cube of term, college and level.

    A cube with a distinct count would shuffle eight copies of each row. Instead, each person's
    first row is flagged per grouping set, so headcounts become sums over a small aggregated table.
    """
    filled_df = standing_df.fillna(NONE, ["college", "levl_code"])

    def is_first_row(*partition_cols: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy("pidm", *partition_cols).orderBy("term_code")
            )
            == 1
        )

    # Keyed by grouping ID (`rolled_up`). A person has one row per term, so IDs 0-3 need no flag.
    first_row_flags = {
        4: is_first_row("college", "levl_code"),
        5: is_first_row("college"),
        6: is_first_row("levl_code"),
        7: is_first_row(),
    }
    dimensions = ["term_code", "college", "levl_code"]
    aggregated_df = (
        filled_df.withColumns(
            {
                f"first_{grouping_id}": flag
                for grouping_id, flag in first_row_flags.items()
            }
        )
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("enrolments"),
            F.sum("credits").alias("credits"),
            *(
                F.count_if(f"first_{grouping_id}").alias(f"first_{grouping_id}")
                for grouping_id in first_row_flags
            ),
        )
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in aggregated_df.columns
        if name not in dimensions
    )
    cube_df = aggregated_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *sum_exprs
    )
    distinct_counts = (
        F.when(F.col("rolled_up") == grouping_id, F.col(f"first_{grouping_id}"))
        for grouping_id in first_row_flags
    )
    return cube_df.fillna(ALL, dimensions).select(
        "rolled_up",
        *dimensions,
        F.coalesce(*distinct_counts, "enrolments").alias("students"),
        "enrolments",
        "credits",
    )


def cohort_retention(sources: Sources) -> DataFrame:
    """Compute the enrolled student count and retention rate per entry cohort and term."""
    enrolments_df = (
        sources.table("registrations", is_live_registration())
        .select("pidm", "term_code")
        .dropna()
    )
    counts_df = (
        enrolments_df.distinct()
        .withColumn("cohort_term", F.min("term_code").over(Window.partitionBy("pidm")))
        .groupBy("cohort_term", "term_code")
        .agg(F.count("*").alias("students"))
    )
    # Every student is enrolled in their entry term, so the maximum count is the cohort size.
    cohort_size = F.max("students").over(Window.partitionBy("cohort_term"))
    return counts_df.withColumns(
        {"cohort_size": cohort_size, "retained_share": F.col("students") / cohort_size}
    )


def approx_distinct_registrants(sources: Sources) -> DataFrame:
    """Estimate distinct students per course and year, with subtotals and a grand total.

    One HLL sketch is built per course and year; coarser grains merge those sketches instead of
    re-aggregating the rows.
    """
    sketches_df = (
        live_course_registrations(sources)
        .groupBy("course_code", F.substring("term_code", 1, 4).alias("term_year"))
        .agg(F.hll_sketch_agg("pidm", SKETCH_BITS).alias("sketch"))
    )
    cube_df = sketches_df.cube("course_code", "term_year").agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("students"),
    )
    grain = F.lit(["course_year", "course", "year", "total"])[F.col("rolled_up")]
    return cube_df.fillna(ALL).select(
        grain.alias("grain"), "course_code", "term_year", "students"
    )
