"""String column expressions. The source data treats empty strings and nulls as equivalent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_if_empty(text: Column | str) -> Column:
    """Convert an empty string to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def empty_as_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null in every string column."""
    return df.selectExpr(
        *(
            f"nullif(`{name}`, '') AS `{name}`" if dtype == "string" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def concat_non_null(*cols: Column | str) -> Column:
    """Concatenate columns, skipping nulls. Return null if all inputs are null or empty."""
    return null_if_empty(F.concat_ws("", *cols))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a string for cross-system matching. Return null if the result is empty."""
    return null_if_empty(F.lower(F.trim(text)))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9. Return null if there are no digits."""
    return null_if_empty(F.regexp_replace(text, "[^0-9]", ""))


def scrub_delimiter(text: Column | str, delimiter: str = ",") -> Column:
    """Replace each occurrence of the delimiter with a space."""
    return F.replace(text, F.lit(delimiter), F.lit(" "))
