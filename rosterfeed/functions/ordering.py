"""Sort keys for `min_by`, which only supports ascending order with nulls first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterfeed.functions.times import EPOCH, timestamp_literal


def timestamp_desc_key(column: str) -> Column:
    """Return a key that sorts timestamps in descending order, nulls first."""
    return timestamp_literal(EPOCH) - F.col(column)


def integer_desc_key(column: str) -> Column:
    """Return a key that sorts integers in descending order."""
    return F.bitwise_not(column)


def smallest_first(column: str) -> Column:
    """Return a key that sorts values in ascending order, nulls last."""
    return F.struct(F.isnull(column), column)
