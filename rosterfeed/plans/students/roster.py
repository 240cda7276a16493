"""Build the student roster in full, or refresh it incrementally for people with changed records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.errors import TableError
from rosterfeed.operators.changes import changed_keys, compare_rows, classify_change
from rosterfeed.operators.joins import join_splittable, semi_join, union_all
from rosterfeed.plans.records import current_names
from rosterfeed.plans.steps import step
from rosterfeed.plans.students.contacts import (
    STREET_PLACEHOLDER,
    feed_addresses,
    feed_contacts,
    preferred_emails,
    with_latest_contacts,
    with_mailing_address,
)
from rosterfeed.plans.students.population import (
    LISTED_PROGRAMS,
    active_students,
    latest_curriculum,
)
from rosterfeed.sources.catalog import Sources, per_person
from rosterfeed.sources.scratch import materialize
from rosterfeed.sources.tables import StoredTable

ROSTER_COLUMNS = (
    "pidm",
    "student_id",
    "first_name",
    "last_name",
    "gender",
    "date_of_birth",
    "race",
    "udcid",
    "email",
    "secondary_email",
    "cell_phone",
    "phone",
    "grad_year",
    "program_code",
    "program_desc",
    "mailing_street1",
    "mailing_city",
    "mailing_state",
    "mailing_zip",
)


def student_roster(
    sources: Sources,
    term: str,
    programs: Sequence[str] = LISTED_PROGRAMS,
    lexical: bool = False,
    no_street: str = STREET_PLACEHOLDER,
) -> DataFrame:
    """Return active students with their latest listed program, demographics and contact details.

    A student must have a current name, a sign-on ID, and known ethnicity and program codes.
    Multiple names, programs, graduation years or preferred emails produce multiple rows.
    """
    sources.hot_people(
        ("curricula", "student_terms", "person_names", "contacts", "addresses")
    )
    students = materialize(student_population(sources, term, programs, lexical))
    return _with_contact_details(sources, students, no_street).select(*ROSTER_COLUMNS)


@per_person("curricula", "student_terms", "person_names")
def student_population(
    sources: Sources,
    term: str,
    programs: Sequence[str] = LISTED_PROGRAMS,
    lexical: bool = False,
) -> DataFrame:
    """Return the roster rows without contact details. Adding those later does not drop any rows."""
    placement = sources.placement
    names = current_names(sources).select(
        "pidm", "public_id", "first_name", "last_name"
    )
    students = latest_curriculum(sources, programs, lexical)
    for required_df in (
        active_students(sources, term),
        sources.table("persons", F.col("udc_id") != ""),
        placement.distinct(names, ["pidm"]),
    ):
        students = placement.join(students, required_df, ["pidm"])
    students = _join_code_title(
        students, sources.codes("PROGRAM"), "program_code", "program_desc"
    )
    students = _join_code_title(students, sources.codes("ETHN"), "ethn_code", "race")
    return students.select(
        "pidm",
        F.col("public_id").alias("student_id"),
        F.coalesce("pref_first_name", "first_name").alias("first_name"),
        "last_name",
        F.col("sex").alias("gender"),
        F.col("birth_date").alias("date_of_birth"),
        "race",
        F.col("udc_id").alias("udcid"),
        "grad_year",
        "program_code",
        "program_desc",
    ).distinct()


def _join_code_title(
    df: DataFrame, codes: DataFrame, code_col: str, title_col: str
) -> DataFrame:
    return join_splittable(
        df, codes.select("code", "title").toDF(code_col, title_col), [code_col]
    )


@per_person("contacts", "addresses", "person_names")
def _with_contact_details(
    sources: Sources, students: DataFrame, no_street: str
) -> DataFrame:
    """Add emails, phone numbers and the mailing address to each student.

    Few people are students, so contacts and addresses are filtered to students before ranking.
    """
    placement = sources.placement
    students = students.filter(sources.members)
    student_keys = students.select("pidm").distinct()

    def filter_to_students(df: DataFrame) -> DataFrame:
        return placement.join(df, student_keys, ["pidm"], "left_semi")

    details = with_latest_contacts(
        student_keys, filter_to_students(feed_contacts(sources))
    )
    details = with_mailing_address(
        details, filter_to_students(feed_addresses(sources)), no_street
    )
    enriched = placement.join(students, details, ["pidm"])
    return placement.left_join_many(
        enriched, filter_to_students(preferred_emails(sources)), ["pidm"]
    )


def format_term_label(term: str) -> str:
    """Return the table label that records which term a stored roster was built for."""
    return f"term {term}"


def refresh_student_table(
    sources: Sources,
    table: StoredTable,
    change_batches: Iterable[DataFrame],
    term: str | None = None,
    programs: Sequence[str] = LISTED_PROGRAMS,
    lexical: bool = False,
    no_street: str = STREET_PLACEHOLDER,
) -> DataFrame:
    """Incrementally refresh a stored roster for the people in `change_batches`.

    `sources` must already include the changes; the batches only need a `pidm` column. The table
    ends up identical to a full build, but only people whose rows changed are upserted or deleted.
    Returns one row per changed person.
    """
    with step("refresh student roster"):
        term = sources.resolve_term(term)
        if table.label() != format_term_label(term):
            raise TableError(
                f"'{table.path}' holds no roster of term {term}; build one first"
            )
        affected_keys = materialize(
            union_all(df.select("pidm") for df in change_batches).distinct()
        )
        affected_sources = sources.for_people(affected_keys)
        rebuilt = materialize(
            student_roster(affected_sources, term, programs, lexical, no_street)
        )
        stored = semi_join(table.read(), affected_keys, ["pidm"])
        changed = materialize(changed_keys(compare_rows(stored, rebuilt), ["pidm"]))
        deleted = changed.filter(F.col("rows_after") == 0)
        table.upsert(semi_join(rebuilt, changed, ["pidm"]), ["pidm"], delete=deleted)
        change_type = classify_change("insert", "delete", "update").alias("change_type")
        return changed.select("pidm", change_type, "rows_before", "rows_after")
