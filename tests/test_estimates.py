"""Test approximate aggregates against exact results, and forecasts against held-out outcomes."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean, median

from pyspark.sql import functions as F

from rosterfeed import Sources
from rosterfeed.plans.enrolment import forecasts, queries
from rosterfeed.plans.enrolment.sql import EXACT_DISTINCT_REGISTRANTS
from rosterfeed.plans.quality.queries import approx_recording_delay
from rosterfeed.plans.students.sql import ACTIVE_STUDENTS
from tests.support import to_multiset, read_records, run_sql, get_sample_data_path


def test_approx_distinct_registrants_are_within_tolerance(spark, data_dir):
    exact = {
        row[:3]: row[3] for row in run_sql(data_dir, EXACT_DISTINCT_REGISTRANTS)[1]
    }
    estimates = queries.approx_distinct_registrants(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(exact)
    for row in estimates:
        assert abs(row.students - exact[row[:3]]) <= max(0.03 * exact[row[:3]], 1)


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays = defaultdict(list)
    for table, event_col in (
        ("jobs", "effective_date"),
        ("registrations", "rsts_date"),
    ):
        for row in read_records(data_dir, table):
            if row[event_col] and row["activity_date"]:
                delay = (row["activity_date"] - row[event_col]).total_seconds()
                delays[table, row[event_col].year].append(math.floor(delay))
    result = approx_recording_delay(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(
        (*key, len(rows)) for key, rows in delays.items()
    )
    for row in result:
        sorted_delays = sorted(delays[row[:2]])
        tolerance = 0.002 * row.row_count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(sorted_delays, value) + 1
            max_rank = bisect_right(sorted_delays, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.row_count <= max_rank + tolerance
            )


def test_return_model_scores_every_spring_student(spark, data_dir):
    pidms_by_term = defaultdict(set)
    for row in read_records(data_dir, "registrations"):
        if row["rsts_code"] in ("AU", "FL", "RE", "RW"):
            pidms_by_term[row["term_code"]].add(row["pidm"])
    result = queries.student_return_model(spark, data_dir).collect()
    expected = [
        (pidm, pidm in pidms_by_term["202530"]) for pidm in pidms_by_term["202510"]
    ]
    assert to_multiset(row[:2] for row in result) == to_multiset(expected)
    assert all(0 <= row.probability <= 1 for row in result)


def test_return_model_is_accurate_without_leakage_from_later_terms(spark):
    sources = Sources.from_folder(spark, get_sample_data_path("sf0.01"))
    forecast = forecasts.predict_returns(sources, 2025)
    rows = forecast.predictions.collect()
    assert forecast.measure >= 0.72
    assert abs(fmean(row.probability - row.returned for row in rows)) <= 0.05

    truncated_sources = sources.with_tables(
        registrations=sources.raw("registrations")
        .filter("term_code <= '202510'")
        .repartition(5),
        student_terms=sources.raw("student_terms").filter("term_code_eff <= '202510'"),
    )
    truncated_rows = forecasts.predict_returns(
        truncated_sources, 2025
    ).predictions.collect()
    assert {row.pidm: row.probability for row in truncated_rows} == {
        r.pidm: r.probability for r in rows
    }


def test_grad_year_is_estimated_for_every_active_student(spark, data_dir):
    known_years_sql = f"SELECT pidm, max(try_cast(grad_year AS INT)) FROM ({ACTIVE_STUDENTS}) GROUP BY pidm"
    result = queries.grad_year_estimate(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        run_sql(data_dir, known_years_sql)[1]
    )
    assert all(2025 <= row.estimated_year <= 2035 for row in result)


def test_grad_year_model_beats_median_baseline_without_label_leakage(spark):
    sources = Sources.from_folder(spark, get_sample_data_path("sf0.01"))
    forecast = forecasts.estimate_grad_years(sources, "202530")
    rows = forecast.predictions.collect()
    known_years = [row.known_year for row in rows if row.known_year]
    assert forecast.measure <= 0.6 * fmean(
        abs(year - median(known_years)) for year in known_years
    )

    masked_grad_date = F.when(
        ~F.col("pidm").isin([row.pidm for row in rows]), F.col("exp_grad_date")
    )
    masked_df = sources.raw("student_terms").withColumn(
        "exp_grad_date", masked_grad_date
    )
    masked_forecast = forecasts.estimate_grad_years(
        sources.with_tables(student_terms=masked_df), "202530"
    )
    columns = ("pidm", "estimated_year")
    assert to_multiset(masked_forecast.predictions, *columns) == to_multiset(
        forecast.predictions, *columns
    )
