from datetime import date, datetime

from pyspark.sql import functions as F

from rosterfeed.functions import contacts, text, times
from tests.support import to_multiset, make_df, settings

A, B = "a", "b"


def assert_expression_cases(spark, schema_ddl, expression, cases):
    """Check an expression against cases, each a tuple of inputs followed by the expected value."""
    df = make_df(spark, schema_ddl, [case[:-1] for case in cases])
    assert to_multiset(df.withColumn("result", expression)) == to_multiset(cases)


def test_only_empty_strings_become_null(spark):
    df = make_df(spark, "a string, n int", [("", 0), (" ", 1), (None, 2)])
    assert to_multiset(text.empty_as_null(df)) == to_multiset(
        [(None, 0), (" ", 1), (None, 2)]
    )


def test_concatenation_skips_nulls(spark):
    cases = [("5", "7", "57"), (None, "7", "7"), (None, None, None)]
    assert_expression_cases(
        spark, "a string, b string", text.concat_non_null(A, B), cases
    )


def test_normalize_text_trims_spaces_only(spark):
    assert_expression_cases(
        spark,
        "a string",
        text.normalize_text(A),
        [(" É\t ", "é\t"), ("  ", None), (None, None)],
    )


def test_phone_format(spark):
    cases = [
        ("555", "0100123", "555-010-0123"),
        ("555", "010012399", "555-010-0123"),
        ("555", "01", "555-01-"),
        ("555", None, "555--"),
        (None, "0100123", "N/A"),
    ]
    assert_expression_cases(
        spark, "a string, b string", contacts.format_phone(F.col(A), F.col(B)), cases
    )


def test_only_long_state_codes_of_known_foreign_nations_are_recoded(spark):
    cases = [
        ("NSW", "AU", "FC"),
        ("NSW", None, "NSW"),
        ("NSW", "US", "NSW"),
        ("ZÖ", "CA", "ZÖ"),
    ]
    assert_expression_cases(
        spark,
        "a string, b string",
        contacts.recode_foreign_state(F.col(A), F.col(B)),
        cases,
    )


def test_date_and_year_format(spark):
    birth_date = datetime(2001, 3, 7, 23, 59)
    assert_expression_cases(
        spark,
        "a timestamp_ntz",
        times.format_date(A, "dd-MMM-yy"),
        [(birth_date, "07-MAR-01")],
    )
    assert_expression_cases(
        spark,
        "a timestamp_ntz",
        times.format_year(A, "TBD"),
        [(birth_date, "2001"), (None, "TBD")],
    )


def test_two_digit_years_parse_as_past_dates(spark):
    cases = [
        ("31-DEC-25", date(2025, 12, 31)),
        ("01-JAN-26", date(1926, 1, 1)),
        ("29-FEB-00", date(2000, 2, 29)),
        ("29-FEB-76", date(1976, 2, 29)),
        ("29-FEB-01", None),
        ("soon", None),
    ]
    assert_expression_cases(
        spark, "a string", times.parse_past_date(A, "dd-MMM-yy", 2025), cases
    )


def test_seconds_round_down_and_ignore_daylight_saving(spark):
    cases = [
        (datetime(2021, 3, 14, 1), datetime(2021, 3, 14, 2, 30), 5400),
        (datetime(2021, 1, 1), datetime(2021, 1, 1, 0, 0, 1, 999_999), 1),
        (datetime(2021, 1, 1, 0, 0, 1, 1), datetime(2021, 1, 1), -2),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        seconds = times.whole_seconds_between(F.col(A), F.col(B))
        assert_expression_cases(
            spark, "a timestamp_ntz, b timestamp_ntz", seconds, cases
        )


def test_next_month_start(spark):
    cases = [
        (datetime(2024, 12, 1), date(2024, 12, 1)),
        (datetime(2024, 12, 1, 0, 0, 0, 1), date(2025, 1, 1)),
    ]
    assert_expression_cases(
        spark,
        "a timestamp_ntz",
        times.month_start(times.next_month_number(F.col(A))),
        cases,
    )
