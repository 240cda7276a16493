"""Skew-tolerant joins. None uses a broadcast hint; Spark decides that from size estimates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FANOUT_SALT_BUCKETS = 1024
MAX_PUSHDOWN_KEYS = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_fanout(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Repartition across all shuffle partitions ahead of a step that multiplies rows.

    Spark would otherwise size the tasks by this input, not by their far larger output.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def join_splittable(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an equi-join whose skewed partitions adaptive query execution (AQE) can split.

    AQE splits a skewed partition only if both sides come directly from the join's own shuffle and
    nothing downstream relies on its partitioning. An aggregation on the same key, before or after
    the join, silently disables this. Adding a hash of the key to the join keys leaves the result
    unchanged, but gives the join a partitioning that no other operator shares.

    Only inner joins can also be split on the right side; otherwise see `join_fanout`.
    """
    key_hash = F.hash(*_coerce_join_keys(left, right, on))
    joined_df = left.withColumn("_tag", key_hash).join(
        right.withColumn("_tag", key_hash), [*on, "_tag"], how
    )
    return joined_df.drop("_tag")


def _coerce_join_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> Sequence[Column | str]:
    """Cast the join keys to their common types, since an int and a long hash differently."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if all(left_types.get(key, "") == right_types.get(key) for key in on):
        return on
    common_schema = left.select(*on).union(right.select(*on)).schema
    return [F.col(key).cast(field.dataType) for key, field in zip(on, common_schema)]


def join_fanout(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join, for when one row may match many rows of `right`.

    The right rows, which should be distinct, are salted into buckets. Each left row is replicated
    only to the buckets that contain its key, so hot keys are spread across tasks without
    multiplying the other keys.
    """
    salted_df = right.withColumn("_lane", _row_salt(right))
    key_salts_df = salted_df.select(*on, "_lane").distinct()
    # Unmatched left rows can go to any salt bucket.
    replicated_df = join_splittable(left, key_salts_df, on, how)
    replicated_df = replicated_df.withColumn(
        "_lane", F.coalesce("_lane", _row_salt(left))
    )
    return (
        repartition_for_fanout(replicated_df, [*on, "_lane"])
        .join(salted_df, [*on, "_lane"], how)
        .drop("_lane")
    )


def _row_salt(df: DataFrame) -> Column:
    return F.pmod(F.xxhash64(*df.columns), F.lit(FANOUT_SALT_BUCKETS))


def flag_matches(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `other_df`."""
    keys_df = other_df.select(*on).distinct().withColumn(flag_col, F.lit(True))
    return join_splittable(df, keys_df, on, "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def semi_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other_df`."""
    return join_splittable(df, other_df.select(*on).distinct(), on, "left_semi")


def build_pushdown_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate on the batch's keys that can be pushed down to prune a scan.

    This is only an optimization and must be followed by a join. A batch with too many keys to
    benefit from data skipping gets an always-true predicate.
    """
    key_values = [
        row[key]
        for row in batch_df.select(key).dropna().distinct().take(MAX_PUSHDOWN_KEYS + 1)
    ]
    return (
        F.col(key).isin(key_values)
        if len(key_values) <= MAX_PUSHDOWN_KEYS
        else F.lit(True)
    )


def priority_union(
    primary_df: DataFrame, fallback_df: DataFrame, key: str
) -> DataFrame:
    """Union `primary_df` with the `fallback_df` rows whose key it lacks. Null keys never match."""
    unmatched_df = join_splittable(
        fallback_df, primary_df.select(key).distinct(), [key], "left_anti"
    )
    return primary_df.unionByName(unmatched_df)
