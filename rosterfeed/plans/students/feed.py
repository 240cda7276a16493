"""Entry points for the student feed. Build and export share only the stored table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfeed.functions.contacts import MISSING_PHONE
from rosterfeed.functions.text import scrub_delimiter
from rosterfeed.functions.times import format_date, parse_past_date
from rosterfeed.plans.steps import step
from rosterfeed.plans.students.contacts import STREET_PLACEHOLDER
from rosterfeed.plans.students.population import LISTED_PROGRAMS, GRAD_YEAR_PLACEHOLDER
from rosterfeed.plans.students.roster import student_roster, format_term_label
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.feeds import FeedDelivery, FeedLayout, read_feed, write_feed
from rosterfeed.sources.tables import StoredTable

log = logging.getLogger(__name__)

# Feed fields in output order, mapped to their header labels.
FIELD_LABELS = {
    "student_id": "Student ID",
    "first_name": "First Name",
    "last_name": "Last Name",
    "gender": "Gender",
    "date_of_birth": "Date Of Birth",
    "race": "Race",
    "udcid": "SSO ID",
    "email": "Primary Email Address",
    "secondary_email": "Secondary Email",
    "cell_phone": "Cell Phone",
    "phone": "Phone",
    "grad_year": "Grad Year",
    "program_code": "Program",
    "program_desc": "Program Desc",
    "mailing_street1": "Primary Address Address1",
    "mailing_street2": "Primary Address Address2",
    "mailing_city": "Primary Address City",
    "mailing_state": "Primary Address State",
    "mailing_zip": "Primary Address Zip",
}
LABELS = tuple(FIELD_LABELS.values())
DATE_FORMAT = "dd-MMM-yy"

# Placeholders written for null values; nulls in all other fields are left empty.
PLACEHOLDERS = {
    "secondary_email": "null",
    "cell_phone": MISSING_PHONE,
    "phone": MISSING_PHONE,
    "grad_year": GRAD_YEAR_PLACEHOLDER,
    "program_desc": "null",
    "mailing_street1": STREET_PLACEHOLDER,
    "mailing_street2": "null",
}


def feed_layout(labels: Sequence[str] = LABELS) -> FeedLayout:
    """Return the feed's file layout: trimmed, double-quoted, comma-delimited fields."""
    return FeedLayout(tuple(FIELD_LABELS), labels, delimiter=",", quote='"', trim=True)


def format_feed_fields(roster: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Drop roster rows without a program and format the fields as strings for export."""
    formatted_columns = {
        "first_name": scrub_delimiter("first_name"),
        "last_name": scrub_delimiter("last_name"),
        "date_of_birth": format_date("date_of_birth", date_format),
        "mailing_street2": F.lit(None).cast("string"),
    }
    return (
        roster.dropna(subset=["program_code"])
        .withColumns(formatted_columns)
        .fillna(PLACEHOLDERS)
    )


def build_student_table(
    sources: Sources,
    table: StoredTable,
    term: str | None = None,
    programs: Sequence[str] = LISTED_PROGRAMS,
    lexical: bool = False,
    no_street: str = STREET_PLACEHOLDER,
) -> DataFrame:
    """Overwrite the stored roster and return it. `term` defaults to the current term."""
    with step("build student roster"):
        term = sources.resolve_term(term)
        log.info("building the student roster for term %s", term)
        table.replace(
            student_roster(sources, term, programs, lexical, no_street),
            format_term_label(term),
        )
        return table.read()


def export_student_feed(
    table: StoredTable,
    folder: str,
    strict: bool = False,
    file_name: str | None = None,
    sanitize: bool = False,
    labels: Sequence[str] = LABELS,
    date_format: str = DATE_FORMAT,
) -> FeedDelivery:
    """Write the feed from the stored roster, without reading the source tables."""
    with step("export student feed"):
        feed_df = format_feed_fields(table.read(), date_format)
        return write_feed(
            feed_df, feed_layout(labels), folder, strict, file_name, sanitize
        )


def read_student_feed(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    latest_birth_year: int,
    labels: Sequence[str] = LABELS,
    date_format: str = DATE_FORMAT,
    no_street: str = STREET_PLACEHOLDER,
) -> DataFrame:
    """Read an exported feed into typed columns, converting placeholders to null.

    Malformed records are quarantined. A two-digit birth year resolves to the latest matching
    year up to `latest_birth_year`.
    """
    raw_df = read_feed(spark, path, feed_layout(labels), quarantine_path)
    placeholders = PLACEHOLDERS | {"mailing_street1": no_street}
    nullified_columns = {
        name: F.nullif(name, F.lit(text)) for name, text in placeholders.items()
    }
    typed_columns = {
        "date_of_birth": parse_past_date(
            "date_of_birth", date_format, latest_birth_year
        ),
        "grad_year": F.col("grad_year").try_cast("int"),
    }
    return raw_df.withColumns(nullified_columns).withColumns(typed_columns)
