"""Entry points for running enrolment queries on a directory of source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterfeed.plans.defaults import AS_OF, TERM
from rosterfeed.plans.enrolment import forecasts, programs, standing
from rosterfeed.sources.catalog import Sources


def registration_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's course load per term, with the student record then in effect."""
    return standing.registration_standing(Sources.from_folder(spark, data_dir))


def enrolment_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headcount and credits by term, college and level, including all subtotals."""
    return standing.enrolment_census(registration_standing(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students from each entry cohort who are registered in each subsequent term."""
    return standing.cohort_retention(Sources.from_folder(spark, data_dir))


def approx_distinct_registrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct student count per course and year, including totals."""
    return standing.approx_distinct_registrants(Sources.from_folder(spark, data_dir))


def program_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count student switches between programs."""
    return programs.program_switches(Sources.from_folder(spark, data_dir))


def student_return_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict the probability that each spring student of the `as_of` year returns in autumn."""
    return forecasts.predict_returns(
        Sources.from_folder(spark, data_dir), as_of.year
    ).predictions


def grad_year_estimate(
    spark: SparkSession, data_dir: str, term: str = TERM
) -> DataFrame:
    """Estimate each active student's graduation year from historical data."""
    return forecasts.estimate_grad_years(
        Sources.from_folder(spark, data_dir), term
    ).predictions
