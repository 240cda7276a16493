"""Find frequent values (heavy hitters) without shuffling the long tail of rare values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterfeed.sources.scratch import materialize

NUM_BUCKETS = 8192


def frequent_values(
    df: DataFrame, group_column: str, value_column: str, min_support: float
) -> DataFrame:
    """Return values that occur in at least a `min_support` fraction of their group's rows.

    The first pass counts rows per hash bucket. A frequent value must fall in a frequent bucket,
    and a group has at most 1 / `min_support` of those, so the second pass only counts values in
    those buckets. The returned `value_rows` and `total_rows` counts are both exact.
    """
    bucketed = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(value_column), F.lit(NUM_BUCKETS))
    )
    is_frequent = F.col("count") >= F.col("total_rows") * F.lit(str(min_support)).cast(
        "decimal(12,11)"
    )
    frequent_buckets = (
        bucketed.groupBy(group_column, "_bucket")
        .count()
        .withColumn("total_rows", F.sum("count").over(Window.partitionBy(group_column)))
        .filter(is_frequent)
        .drop("count")
    )
    return (
        bucketed.join(materialize(frequent_buckets), [group_column, "_bucket"])
        .groupBy(group_column, value_column, "total_rows")
        .count()
        .filter(is_frequent)
        .select(
            group_column, value_column, F.col("count").alias("value_rows"), "total_rows"
        )
    )
