"""Data quality checks for the two rosters, whether freshly computed or read from stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.text import extract_digits, normalize_text
from rosterfeed.operators.changes import compare_rows
from rosterfeed.operators.joins import union_all
from rosterfeed.plans.students.contacts import STREET_PLACEHOLDER
from rosterfeed.plans.students.feed import format_feed_fields, feed_layout
from rosterfeed.plans.workforce.feed import LAYOUT as WORKFORCE_LAYOUT
from rosterfeed.sources.feeds import MAX_LINE_BYTES, FeedLayout, line_bytes

# Regex patterns for the characters that corrupt an unescaped line in each feed.
WORKFORCE_UNSAFE_PATTERNS = {"line_break": r"[\r\n]", "tab": r"\t"}
STUDENT_UNSAFE_PATTERNS = {"line_break": r"[\r\n]", "quote": '"'}

# Workforce contact channels, mapped to the roster column that each requires.
CONTACT_CHANNELS = {
    "with_email": "primary_email",
    "with_phone": "perm_addr_phone",
    "with_home": "perm_addr_line1",
    "with_work": "bill_addr_line1",
    "with_emergency": "emer_addr_phone",
}


def find_unsafe_values(workforce: DataFrame, students: DataFrame) -> DataFrame:
    """Find values that would corrupt a feed line, with their column name and `student_id`."""
    workforce_issues = _find_unsafe_in_feed(
        workforce, "workforce", WORKFORCE_UNSAFE_PATTERNS
    )
    return workforce_issues.unionByName(
        _find_unsafe_in_feed(students, "student", STUDENT_UNSAFE_PATTERNS)
    ).distinct()


def _find_unsafe_in_feed(
    roster: DataFrame, feed: str, patterns: Mapping[str, str]
) -> DataFrame:
    string_cols = [name for name, dtype in roster.dtypes if dtype == "string"]
    unsafe_rows = roster.filter(
        F.concat_ws("", *string_cols).rlike("|".join(patterns.values()))
    )
    unpivoted = unsafe_rows.withColumn("owner", F.col("student_id")).unpivot(
        "owner", string_cols, "column_name", "bad_value"
    )
    matches = (
        F.when(F.col("bad_value").rlike(pattern), name)
        for name, pattern in patterns.items()
    )
    return unpivoted.select(
        F.lit(feed).alias("feed"),
        F.col("owner").alias("student_id"),
        "column_name",
        F.explode(F.array(*matches)).alias("problem"),
        "bad_value",
    ).dropna(subset=["problem"])


def find_overlong_rows(workforce: DataFrame, students: DataFrame) -> DataFrame:
    """Find rows that exceed the line size limit, with their size in bytes and longest column."""
    workforce_issues = _find_overlong_in_feed(workforce, "workforce", WORKFORCE_LAYOUT)
    return workforce_issues.unionByName(
        _find_overlong_in_feed(format_feed_fields(students), "student", feed_layout())
    ).distinct()


def _find_overlong_in_feed(df: DataFrame, feed: str, layout: FeedLayout) -> DataFrame:
    column_sizes = (
        F.struct(F.octet_length(name).alias("size"), F.lit(name).alias("name"))
        for name in layout.columns
    )
    line_sizes = df.select(
        F.lit(feed).alias("feed"),
        "student_id",
        line_bytes(layout.render()).alias("line_bytes"),
        F.greatest(*column_sizes)["name"].alias("longest_column"),
    )
    return line_sizes.filter(F.col("line_bytes") > MAX_LINE_BYTES)


def find_duplicate_sign_on_ids(workforce: DataFrame, students: DataFrame) -> DataFrame:
    """Find sign-on IDs duplicated within a feed, and the columns in which their rows differ."""
    workforce_issues = _find_duplicates_in_feed(workforce, "workforce", "pers_net_id")
    return workforce_issues.unionByName(
        _find_duplicates_in_feed(students, "student", "udcid")
    )


def _find_duplicates_in_feed(
    roster: DataFrame, feed: str, sign_on_col: str
) -> DataFrame:
    def name_if_differing(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(name) != F.max(name)), name)

    differing_columns = F.concat_ws(
        ",", *map(name_if_differing, sorted(roster.columns))
    )
    return (
        roster.dropna(subset=[sign_on_col])
        .groupBy(F.lit(feed).alias("feed"), F.col(sign_on_col).alias("sign_on_id"))
        .agg(
            F.count("*").alias("row_count"),
            differing_columns.alias("differing_columns"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_feed_mismatches(workforce: DataFrame, students: DataFrame) -> DataFrame:
    """For IDs present in both feeds, find the fields whose normalized values differ."""
    street = F.nullif("mailing_street1", F.lit(STREET_PLACEHOLDER))
    field_pairs = {
        "first_name": (normalize_text("given_name"), normalize_text("first_name")),
        "email": (normalize_text("primary_email"), normalize_text("email")),
        "phone": (extract_digits("perm_addr_phone"), extract_digits("phone")),
        "street": (
            normalize_text(F.nullif("perm_addr_line1", F.lit(STREET_PLACEHOLDER))),
            normalize_text(street),
        ),
        "zip": (normalize_text("perm_addr_postal"), normalize_text("mailing_zip")),
    }

    def unpivot_fields(roster: DataFrame, feed_index: int) -> DataFrame:
        values = [pair[feed_index].alias(name) for name, pair in field_pairs.items()]
        rows_with_id = roster.dropna(subset=["student_id"])
        return rows_with_id.unpivot("student_id", values, "field_name", "value")

    # Keep null values in the comparison, because they still show that the ID is in a feed.
    in_workforce = F.col("in_before")
    in_students = F.col("in_after")
    has_value = F.isnotnull("value")
    finding = (
        F.when(~F.bool_or(in_workforce) | ~F.bool_or(in_students), None)
        .when(~F.bool_or(has_value & (in_workforce != in_students)), None)
        .when(~F.bool_or(has_value & in_students), "workforce_only")
        .when(~F.bool_or(has_value & in_workforce), "student_only")
        .when(F.bool_or(has_value & in_workforce & in_students), "overlap")
        .otherwise("different")
    )
    compared = compare_rows(unpivot_fields(workforce, 0), unpivot_fields(students, 1))
    return (
        compared.groupBy("student_id", "field_name")
        .agg(finding.alias("finding"))
        .dropna()
    )


def contact_completeness(workforce: DataFrame) -> DataFrame:
    """Count the members with each contact channel populated, per department and overall."""
    department = F.coalesce("department", F.lit("(none)")).alias("department")
    department_key = F.struct(F.lit(False).alias("is_total"), department)
    total_key = F.struct(
        F.lit(True).alias("is_total"), F.lit("ALL").alias("department")
    )
    members = (
        workforce.dropna(subset=["student_id"])
        .select(
            F.inline(F.array(department_key, total_key)),
            "student_id",
            *CONTACT_CHANNELS.values(),
        )
        .groupBy("is_total", "department", "student_id")
        .agg(
            *(
                (F.count(column) > 0).alias(name)
                for name, column in CONTACT_CHANNELS.items()
            )
        )
    )
    # Ensure the total row is present even when the roster is empty.
    total_placeholder = workforce.sparkSession.range(1).select(
        F.inline(F.array(total_key))
    )
    complete_count = F.count_if(F.least(*CONTACT_CHANNELS))
    return (
        union_all([members, total_placeholder])
        .groupBy("is_total", "department")
        .agg(
            F.count("student_id").alias("members"),
            *(F.count_if(name).alias(name) for name in CONTACT_CHANNELS),
            F.try_divide(complete_count, F.count("student_id")).alias("complete_share"),
        )
    )
