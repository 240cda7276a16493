"""Diagnostic reports on people excluded from the student feed and on incorrect feed values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.contacts import format_phone
from rosterfeed.operators.joins import (
    flag_matches,
    join_splittable,
    semi_join,
    union_all,
)
from rosterfeed.operators.versions import top_n_per_key
from rosterfeed.plans.records import (
    ACTIVE_STUDENT_STATUS,
    current_names,
    is_live_registration,
)
from rosterfeed.plans.students.contacts import (
    CELL_PHONE,
    MAILING_PHONE,
    contact_rank,
    feed_contacts,
)
from rosterfeed.plans.students.population import (
    ACTIVE_CURRICULUM_STATUS,
    LISTED_PROGRAMS,
    curriculum_version,
    latest_curriculum,
    listed_curricula,
)
from rosterfeed.plans.students.roster import student_population
from rosterfeed.sources.catalog import Sources

# Eligibility checks in order, each mapped to the reason reported if it is the first to fail.
EXCLUSION_REASONS_BY_CHECK = {
    "has_program": "no_listed_program",
    "has_record": "no_term_record",
    "is_active": "not_active",
    "has_name": "no_current_name",
    "has_person": "no_demographics",
    "has_ethnicity": "no_ethnicity",
    "has_sign_on": "no_sign_on",
    "program_known": "unknown_program",
}


def exclusion_reasons(
    sources: Sources, term: str, programs: Sequence[str] = LISTED_PROGRAMS
) -> DataFrame:
    """Return the first exclusion reason, or `included`, for each person with a curriculum."""
    true_lit = F.lit(True)
    known_programs = sources.codes("PROGRAM").select(
        F.col("code").alias("program_code")
    )
    ethnicities = sources.codes("ETHN").select(F.col("code").alias("ethn_code"))
    latest_curricula = latest_curriculum(sources, programs)
    flag_dfs = [
        sources.table("curricula").select("pidm", true_lit.alias("has_curriculum")),
        flag_matches(
            latest_curricula, known_programs, ["program_code"], "program_known"
        ).select("pidm", true_lit.alias("has_program"), "program_known"),
        _latest_term_records(
            sources.table("student_terms", F.col("term_code_eff") >= term)
        ).select("pidm", true_lit.alias("has_record"), "is_active"),
        current_names(sources).select("pidm", true_lit.alias("has_name")),
        flag_matches(
            sources.table("persons"), ethnicities, ["ethn_code"], "has_ethnicity"
        ).select(
            "pidm",
            true_lit.alias("has_person"),
            "has_ethnicity",
            F.isnotnull("udc_id").alias("has_sign_on"),
        ),
    ]
    failures = (
        F.when(F.count_if(flag) == 0, reason)
        for flag, reason in EXCLUSION_REASONS_BY_CHECK.items()
    )
    person_reasons = (
        union_all(flag_dfs)
        .groupBy("pidm")
        .agg(
            F.bool_or("has_curriculum").alias("has_curriculum"),
            F.coalesce(*failures, F.lit("included")).alias("reason"),
        )
    )
    return person_reasons.filter("has_curriculum").drop("has_curriculum")


def find_missed_by_term_floor(
    sources: Sources, term: str, programs: Sequence[str] = LISTED_PROGRAMS
) -> DataFrame:
    """Find registered, active students in listed programs whose latest record predates `term`.

    Term records are only written on change, so the feed incorrectly excludes these students.
    """
    active_curricula = listed_curricula(sources, programs).filter(
        F.col("cact_code") == ACTIVE_CURRICULUM_STATUS
    )
    course_counts = (
        sources.table(
            "registrations", is_live_registration() & (F.col("term_code") == term)
        )
        .groupBy("pidm")
        .agg(F.count_distinct("course_code").alias("courses"))
    )
    return (
        _latest_term_records(sources.table("student_terms"))
        .filter((F.col("last_term") < term) & F.col("is_active"))
        .join(active_curricula.select("pidm").distinct(), "pidm", "left_semi")
        .join(course_counts, "pidm")
        .select("pidm", "last_term", "courses")
    )


def find_curriculum_order_discrepancies(
    sources: Sources, programs: Sequence[str] = LISTED_PROGRAMS
) -> DataFrame:
    """Find people whose latest curriculum differs between numeric and lexical version ordering."""
    versions = listed_curricula(sources, programs).withColumn(
        "key", curriculum_version()
    )
    latest_keys = (
        versions.filter(F.col("cact_code") == ACTIVE_CURRICULUM_STATUS)
        .groupBy("pidm")
        .agg(
            F.max("key").alias("typed"),
            F.max_by("key", curriculum_version(lexical=True)).alias("text"),
        )
        .filter(F.col("typed") != F.col("text"))
        .unpivot("pidm", ["typed", "text"], "order", "key")
    )

    def value_for_ordering(ordering: str, column: str) -> Column:
        return F.when(F.col("order") == ordering, F.col(column))

    # collect_set only sees listed programs, so its size is bounded by the program list.
    def programs_for_ordering(ordering: str) -> Column:
        return F.array_join(
            F.array_sort(F.collect_set(value_for_ordering(ordering, "program_code"))),
            ",",
        )

    return (
        join_splittable(versions, latest_keys, ["pidm", "key"])
        .groupBy("pidm")
        .agg(
            F.max(value_for_ordering("typed", "seqno")).alias("typed_seqno"),
            F.max(value_for_ordering("text", "seqno")).alias("text_seqno"),
            programs_for_ordering("typed").alias("typed_programs"),
            programs_for_ordering("text").alias("text_programs"),
        )
        .withColumn(
            "program_changes", F.col("typed_programs") != F.col("text_programs")
        )
    )


def _latest_term_records(records: DataFrame) -> DataFrame:
    """Return each person's `last_term` and whether any record for that term `is_active`."""
    is_active = F.col("stst_code").eqNullSafe(ACTIVE_STUDENT_STATUS)
    latest = F.max(
        F.struct(
            F.col("term_code_eff").alias("last_term"), is_active.alias("is_active")
        )
    )
    return records.groupBy("pidm").agg(latest.alias("last")).select("pidm", "last.*")


def find_malformed_phones(sources: Sources, term: str) -> DataFrame:
    """Find student phone numbers that the feed exports incorrectly, and classify each one.

    `problem` is `no_area` if the number is omitted because it has no area code, `truncated` if
    formatting drops digits, and `malformed` if the exported value is not `AAA-NNN-NNNN`.
    """
    students = student_population(sources, term)
    phones = feed_contacts(sources).filter(
        (F.col("kind") == "PHONE") & F.col("type_code").isin(CELL_PHONE, MAILING_PHONE)
    )
    student_phones = semi_join(phones, students, ["pidm"])
    area = F.col("phone_area")
    number = F.col("phone_number")
    formatted = format_phone(area, number)
    stored_digits, formatted_digits = (
        F.regexp_count(text, F.lit("[0-9]"))
        for text in (F.concat_ws("", area, number), formatted)
    )
    lost_digits = stored_digits - formatted_digits
    problem = (
        F.when(area.isNull() & (lost_digits > 0), "no_area")
        .when(lost_digits > 0, "truncated")
        .when(
            area.isNotNull() & ~formatted.rlike(r"\A[0-9]{3}-[0-9]{3}-[0-9]{4}\z"),
            "malformed",
        )
    )
    field_name = F.when(F.col("type_code") == CELL_PHONE, "cell_phone").otherwise(
        "phone"
    )
    checked_phones = top_n_per_key(
        student_phones, ["pidm", "type_code"], [contact_rank()]
    ).select(
        "pidm",
        field_name.alias("field_name"),
        area,
        number,
        formatted.alias("feed_value"),
        lost_digits.alias("lost_digits"),
        problem.alias("problem"),
    )
    return checked_phones.dropna(subset="problem")
