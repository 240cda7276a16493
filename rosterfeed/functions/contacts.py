"""Column expressions that format contact details for downstream feed consumers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code values expected by downstream consumers.
MISSING_PHONE = "N/A"
DOMESTIC_NATION_CODE = "US"
FOREIGN_STATE_CODE = "FC"


def format_phone(area_code: Column, number: Column) -> Column:
    """Format a phone number as `AAA-NNN-NNNN`, or return `MISSING_PHONE` if the area code is null.

    Missing digits are not padded.
    """
    number = F.coalesce(number, F.lit(""))
    dash = F.lit("-")
    formatted = F.concat(
        area_code, dash, F.substring(number, 1, 3), dash, F.substring(number, 4, 4)
    )
    return F.coalesce(formatted, F.lit(MISSING_PHONE))


def recode_foreign_state(state: Column, nation: Column) -> Column:
    """Replace foreign states longer than two characters with `FOREIGN_STATE_CODE`.

    A null nation is treated as domestic.
    """
    is_long_foreign_state = (F.length(state) > 2) & (nation != DOMESTIC_NATION_CODE)
    return F.when(is_long_foreign_state, FOREIGN_STATE_CODE).otherwise(state)
