"""Default parameters and helpers for the predefined queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from rosterfeed.functions.times import month_number
from rosterfeed.sources.scratch import new_scratch_path
from rosterfeed.sources.tables import StoredTable

# Default reporting timestamp and academic term.
AS_OF = datetime(2025, 10, 1)
TERM = "202530"


def month_start_before(as_of: datetime, months: int = 1) -> datetime:
    """Return the start of the month that is `months` months before `as_of`."""
    year, month = divmod(month_number(as_of) - months, 12)
    return datetime(year, month + 1, 1)


def next_term(term: str) -> str:
    """Return the next term code. Each year has terms 10, 20 and 30."""
    return f"{int(term[:4]) + 1}10" if term.endswith("30") else str(int(term) + 10)


def create_scratch_table(spark: SparkSession, purpose: str) -> StoredTable:
    """Create an empty table in the shared scratch directory."""
    return StoredTable(spark, new_scratch_path(spark, purpose))
