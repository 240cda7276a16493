"""Forecast autumn retention in the student feed and estimate graduation years."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfeed.operators.joins import union_all
from rosterfeed.operators.learning import area_under_roc, fit_probability_model
from rosterfeed.operators.timeline import latest, total
from rosterfeed.plans.enrolment.standing import TERM_TIMELINE
from rosterfeed.plans.records import is_live_registration
from rosterfeed.plans.students.population import active_students
from rosterfeed.sources.catalog import Sources, per_person
from rosterfeed.sources.scratch import materialize

log = logging.getLogger(__name__)

# Term code suffixes, study levels, and registration statuses that mark a dropped course.
SPRING, SUMMER, AUTUMN = "10", "20", "30"
LEVELS = ("UG", "GR", "LI")
DROPPED_STATUSES = ("DD", "DW")

RETURN_FEATURES = ("courses", "dropped_tenths", "progress", "years_left")

# Maximum years until graduation, and the fallback study duration when there is no training data.
GRADUATION_HORIZON = 10
DEFAULT_YEARS_OF_STUDY = 4


@dataclass(frozen=True)
class Forecast:
    """Predictions and their evaluation metric on known outcomes (None if it is undefined)."""

    predictions: DataFrame
    measure: float | None


def predict_returns(sources: Sources, year: int) -> Forecast:
    """Predict the probability that each spring student of `year` registers that autumn.

    The model is trained on earlier years and uses no data from after that spring; autumn data only
    populates the `returned` label. The evaluation metric is the area under the ROC curve.
    """
    term = F.col("term_code")
    spring_term = f"{year}{SPRING}"
    features_df = materialize(_build_spring_features(sources, year))
    probability = fit_probability_model(
        features_df.filter(term < spring_term), RETURN_FEATURES, "returned"
    )
    predictions_df = features_df.filter(term == spring_term).select(
        "pidm", "returned", probability.alias("probability")
    )
    auc = area_under_roc(predictions_df, "probability", "returned")
    log.info("area under the ROC curve for the spring of %d: %s", year, auc)
    return Forecast(predictions_df, auc)


def estimate_grad_years(sources: Sources, term: str) -> Forecast:
    """Estimate each active student's graduation year, evaluated by mean absolute error.

    The estimate is the entry year plus the median study duration for the student's level and entry
    season. Medians use only inactive students, so active students' known years form a holdout set.
    """
    year = int(term[:4])
    profiles_df = materialize(_build_entrant_profiles(sources, term))
    study_years = _median_study_years(profiles_df.filter(~F.col("is_active")))
    estimate = F.coalesce("entry_year", F.lit(year)) + study_years
    clipped_estimate = F.least(
        F.greatest(estimate, F.lit(year)), F.lit(year + GRADUATION_HORIZON)
    )
    estimates_df = profiles_df.filter("is_active").select(
        "pidm", "known_year", clipped_estimate.alias("estimated_year")
    )
    mae = estimates_df.agg(
        F.avg(F.abs(F.col("estimated_year") - F.col("known_year")))
    ).first()[0]
    log.info("mean absolute error of graduation years in term %s: %s", term, mae)
    return Forecast(estimates_df, mae)


def _bucket_category(column: Column, categories: tuple[str, ...]) -> Column:
    return F.when(column.isin(*categories), column).otherwise("other")


def _clip(column: Column, lower: int, upper: int) -> Column:
    return F.when(column < lower, lower).when(column > upper, upper).otherwise(column)


def _term_year(term: Column) -> Column:
    return F.substring(term, 1, 4).try_cast("int")


@per_person("registrations", "student_terms")
def _build_spring_features(sources: Sources, year: int) -> DataFrame:
    """Build point-in-time features and a label per person and attended spring, through `year`."""
    term = F.col("term_code")
    gather = sources.placement.gather
    course_loads_df = (
        gather(sources.table("registrations", term <= f"{year}{AUTUMN}"), ["pidm"])
        .groupBy("pidm", term, "course_code")
        .agg(
            F.bool_or(is_live_registration()).alias("live"),
            F.bool_or(F.col("rsts_code").isin(*DROPPED_STATUSES)).alias("dropped"),
        )
        .groupBy("pidm", term)
        .agg(F.count_if("live").alias("live"), F.count_if("dropped").alias("dropped"))
    )
    student_terms_df = sources.table(
        "student_terms", F.col("term_code_eff") <= f"{year}{SPRING}"
    ).select(
        "pidm", F.col("term_code_eff").alias("term_code"), "levl_code", "exp_grad_date"
    )
    history_df = (
        union_all([course_loads_df, gather(student_terms_df, ["pidm"])])
        .dropna(subset=["term_code"])
        .groupBy("pidm", term)
        .agg(
            F.sum("live").alias("live"),
            F.sum("dropped").alias("dropped"),
            F.min("levl_code").alias("levl_code"),
            F.max(F.year("exp_grad_date")).alias("grad_year"),
        )
    )
    is_enrolled = F.col("live") > 0
    cumulative_df = TERM_TIMELINE.through(
        history_df,
        terms_taken=total((is_enrolled & ~term.endswith(SUMMER)).cast("int")),
        all_live=total(F.col("live")),
        all_dropped=total(F.col("dropped")),
        level=latest(F.col("levl_code")),
        expected=latest(F.col("grad_year")),
    )
    labelled_df = TERM_TIMELINE.reversed().before(
        cumulative_df,
        next_autumn=latest(F.when(is_enrolled & term.endswith(AUTUMN), term)),
    )
    drop_rate = F.col("all_dropped") / (F.col("all_dropped") + F.col("all_live"))
    progress = F.concat(
        _bucket_category(F.col("level"), LEVELS), _clip(F.col("terms_taken"), 1, 9)
    )
    years_left = _clip(F.col("expected") - _term_year(term), 0, 2).cast("string")
    return labelled_df.filter(is_enrolled & term.endswith(SPRING)).select(
        "pidm",
        term,
        F.col("next_autumn")
        .eqNullSafe(F.overlay(term, F.lit(AUTUMN), 5))
        .alias("returned"),
        _clip(F.col("live"), 1, 7).alias("courses"),
        F.floor(drop_rate * 10).alias("dropped_tenths"),
        progress.alias("progress"),
        F.coalesce(years_left, F.lit("unknown")).alias("years_left"),
    )


def _build_entrant_profiles(sources: Sources, term: str) -> DataFrame:
    """Return each person's entry year and season, study level and recorded graduation year."""
    term_code = F.col("term_code")
    is_valid_term = term_code.rlike(rf"\A(19|20)\d\d({SPRING}|{SUMMER}|{AUTUMN})\z")
    student_terms_df = sources.table("student_terms").select(
        "pidm",
        F.col("term_code_eff").alias("term_code"),
        "levl_code",
        F.year("exp_grad_date").alias("expected"),
    )
    enrolments_df = (
        sources.table("registrations", is_live_registration())
        .select("pidm", term_code)
        .distinct()
    )
    active_df = active_students(sources, term).select(
        "pidm",
        F.lit(True).alias("is_active"),
        F.col("grad_year").try_cast("int").alias("known"),
    )

    def latest_non_null(col_name: str) -> Column:
        return F.max(F.when(F.isnotnull(col_name), F.struct(term_code, col_name)))[
            col_name
        ]

    entry_term = F.min(F.when(is_valid_term, term_code))
    return (
        union_all([student_terms_df, enrolments_df, active_df])
        .groupBy("pidm")
        .agg(
            (F.count("is_active") > 0).alias("is_active"),
            F.max("known").alias("known_year"),
            _term_year(entry_term).alias("entry_year"),
            _bucket_category(
                F.substring(entry_term, 5, 2), (SPRING, SUMMER, AUTUMN)
            ).alias("season"),
            _bucket_category(latest_non_null("levl_code"), LEVELS).alias("level"),
            latest_non_null("expected").alias("expected"),
        )
    )


def _median_study_years(profiles_df: DataFrame) -> Column:
    """Build an expression for the median study duration of the most specific group with data.

    Level and season have four values each and durations are clipped, so the medians are computed
    from a small frequency table and at most 21 rows are collected to the driver.
    """
    duration = _clip(F.col("expected") - F.col("entry_year"), 0, GRADUATION_HORIZON)
    counts_df = (
        profiles_df.groupBy("level", "season", duration.alias("length"))
        .count()
        .dropna()
    )
    medians_df = counts_df.rollup("level", "season").agg(
        F.percentile("length", 0.5, F.col("count"))
    )
    study_years = F.lit(DEFAULT_YEARS_OF_STUDY)
    for level, season, median in medians_df.orderBy("season", "level").collect():
        in_group = (F.col("level") == level) if level else F.lit(True)
        if season:
            in_group &= F.col("season") == season
        study_years = F.when(in_group, int(median + 0.5)).otherwise(study_years)
    return study_years
