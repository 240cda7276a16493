"""Top-row selection per key. To keep all tied rows, see `PartitionStrategy.keep_max_rows`."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int = 1
) -> DataFrame:
    """Return each key's first `count` rows by `order_by`, which must break all relevant ties.

    Spark also applies a small rank limit on the map side, so a hot key shuffles only `count` rows
    per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= count)
        .drop("_place")
    )


def pivot_top_row_per_role(
    df: DataFrame,
    keys: Sequence[str],
    role_conditions: Mapping[str, Column],
    rank: Column,
    fields: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key, with a struct of `fields` from each role's lowest-`rank` row.

    A single partial aggregation replaces a filter, a window and a join per role.
    """
    ranked_df = df.filter(reduce(operator.or_, role_conditions.values())).withColumns(
        {"_rank": rank, "_fields": F.struct(*fields)}
    )
    return ranked_df.groupBy(*keys).agg(
        *(
            F.min_by("_fields", F.when(condition, F.col("_rank"))).alias(role)
            for role, condition in role_conditions.items()
        )
    )
