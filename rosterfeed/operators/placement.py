"""Partition strategies that isolate hot keys so that all other keys can use a cheaper plan.

A regular key is best shuffled once, after which all its windows, joins and aggregations run in the
same task. A hot key must be spread across tasks, which takes more shuffles. A job written against
`PartitionStrategy` can run either way, so only hot keys incur the extra cost.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterfeed.functions.times import timestamp_literal
from rosterfeed.operators.joins import join_fanout, join_splittable, union_all
from rosterfeed.operators.timeline import Timeline
from rosterfeed.operators.versions import top_n_per_key

# Approximate row count at which a key is considered hot; the session config overrides the default.
HOT_KEY_SETTING = "spark.rosterfeed.hotKeyRows"
HOT_KEY_ROWS = 50_000
HOT_KEY_SAMPLE_ROWS = 50
MAX_LISTED_HOT_KEYS = 1000
COLOCATED_ROWS_PER_TASK = 200_000


class PartitionStrategy(ABC):
    """Interface for per-key operations. All strategies produce the same results."""

    @abstractmethod
    def gather(
        self, rows: DataFrame, keys: Sequence[str], row_count: int = 0
    ) -> DataFrame:
        """Partition rows as needed for several steps that all group by at least `keys`.

        Spark sizes tasks by compressed bytes, but records take many times more space in memory.
        If an estimated `row_count` is given, it determines the number of partitions instead.
        """

    @abstractmethod
    def join(
        self, left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run an equi-join. Except for inner joins, `right` should have one row per key."""

    @abstractmethod
    def left_join_many(
        self, left: DataFrame, right: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Left join to the distinct rows of `right`, which may have many rows per key."""

    @abstractmethod
    def keep_max_rows(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        version: str,
        among: Column | None = None,
    ) -> DataFrame:
        """Return the rows with each key's maximum version, including ties.

        Rows with a null key or version are dropped. If `among` is given, only rows that satisfy it
        determine the maximum, but every row with that version is returned.
        """

    @abstractmethod
    def timeline(self, sliced: Timeline) -> Timeline:
        """Adapt a sliced timeline to this strategy, disabling slicing if it is not needed."""

    @abstractmethod
    def distinct(
        self, rows: DataFrame, keys: Sequence[str], row_count: int = 0
    ) -> DataFrame:
        """Deduplicate rows and prepare them for a join on `keys`. For `row_count`, see `gather`.

        The result is also ready to `aggregate` by `keys` plus any prefix of the other columns.
        """

    @abstractmethod
    def aggregate(
        self, rows: DataFrame, keys: Sequence[str], /, **aggregations: Column
    ) -> DataFrame:
        """Aggregate many small groups by `keys`. Each aggregation is one aggregate function."""

    def as_of_snapshot(
        self,
        history_df: DataFrame,
        keys: Sequence[str],
        effective_col: str,
        as_of: datetime,
    ) -> DataFrame:
        """Return each key's rows with the latest effective date on or before `as_of`."""
        effective_df = history_df.filter(
            F.col(effective_col) <= timestamp_literal(as_of)
        )
        return self.keep_max_rows(effective_df, keys, effective_col)


class ColocatedStrategy(PartitionStrategy):
    """Strategy for keys whose rows fit into one task.

    Grouping is sort-based, and later steps reuse the sort order. Each `groupBy` would instead build
    two hash tables of the task's groups, and here there are nearly as many groups as rows.
    """

    def gather(
        self, rows: DataFrame, keys: Sequence[str], row_count: int = 0
    ) -> DataFrame:
        num_partitions = ceil(row_count / COLOCATED_ROWS_PER_TASK)
        return (
            rows.repartition(num_partitions, *keys)
            if num_partitions > 1
            else rows.repartition(*keys)
        )

    def join(
        self, left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        return left.join(right, list(on), how)

    def left_join_many(
        self, left: DataFrame, right: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        return left.join(self.distinct(right, on), list(on), "left")

    def keep_max_rows(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        version: str,
        among: Column | None = None,
    ) -> DataFrame:
        window = Window.partitionBy(*keys)
        non_null_df = rows.dropna(subset=[*keys, version])
        if among is None:
            ranked_df = non_null_df.withColumn(
                "_rank", F.rank().over(window.orderBy(F.desc(version)))
            )
            return ranked_df.filter(F.col("_rank") == 1).drop("_rank")
        with_max_df = non_null_df.withColumn(
            "_max", F.max(F.when(among, F.col(version))).over(window)
        )
        return with_max_df.filter(F.col(version) == F.col("_max")).drop("_max")

    def timeline(self, sliced: Timeline) -> Timeline:
        return replace(sliced, sliced=False)

    def distinct(
        self, rows: DataFrame, keys: Sequence[str], row_count: int = 0
    ) -> DataFrame:
        dedup_cols = [*keys, *(name for name in rows.columns if name not in keys)]
        return top_n_per_key(
            self.gather(rows, keys, row_count), dedup_cols, [F.lit(0)], 1
        )

    def aggregate(
        self, rows: DataFrame, keys: Sequence[str], /, **aggregations: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys)
        agg_columns = [
            agg.over(window).alias(name) for name, agg in aggregations.items()
        ]
        # Unlike `row_number`, a running count needs no ordering, which avoids an extra sort.
        row_number = F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        aggregated_df = rows.select(*keys, *agg_columns, row_number.alias("_place"))
        return aggregated_df.filter(F.col("_place") == 1).drop("_place")


class SkewedStrategy(PartitionStrategy):
    """Strategy for keys of any size: partial aggregation, splittable joins and sliced timelines."""

    def gather(
        self, rows: DataFrame, keys: Sequence[str], row_count: int = 0
    ) -> DataFrame:
        return rows

    def join(
        self, left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        return join_splittable(left, right, on, how)

    def left_join_many(
        self, left: DataFrame, right: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        return join_fanout(left, right.distinct(), on, "left")

    def keep_max_rows(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        version: str,
        among: Column | None = None,
    ) -> DataFrame:
        eligible_df = rows if among is None else rows.filter(among)
        max_versions_df = eligible_df.groupBy(*keys).agg(F.max(version).alias(version))
        return join_splittable(
            rows, max_versions_df, [*keys, version], "left_semi"
        ).select(*rows.columns)

    def timeline(self, sliced: Timeline) -> Timeline:
        return sliced

    def distinct(
        self, rows: DataFrame, keys: Sequence[str], row_count: int = 0
    ) -> DataFrame:
        return rows.distinct()

    def aggregate(
        self, rows: DataFrame, keys: Sequence[str], /, **aggregations: Column
    ) -> DataFrame:
        return rows.groupBy(*keys).agg(
            *(agg.alias(name) for name, agg in aggregations.items())
        )


TOGETHER = ColocatedStrategy()
SPREAD = SkewedStrategy()


def sample_hot_keys(
    tables: Mapping[str, DataFrame], key: str, weights: Mapping[str, int] | None = None
) -> dict[str, set]:
    """Estimate the hot values of `key` in each table from a single sample across all tables.

    The sample is only used to choose strategies, so sampling error cannot affect results. A table's
    weight multiplies its sampling fraction. If there are more than `MAX_LISTED_HOT_KEYS` hot keys,
    every table's set is filled from all of them, so that it exceeds the `assign_strategies` limit.
    """
    spark = next(iter(tables.values())).sparkSession
    threshold = int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    fraction = min(1.0, HOT_KEY_SAMPLE_ROWS / threshold)
    sample_df = union_all(
        df.select(key, F.lit(name).alias("_table")).filter(
            F.rand(seed=0) < (weights or {}).get(name, 1) * fraction
        )
        for name, df in tables.items()
    )
    counts_df = sample_df.dropna().groupBy(key, "_table").count()
    hot_key_rows = counts_df.filter(F.col("count") >= threshold * fraction).take(
        MAX_LISTED_HOT_KEYS + 1
    )
    exceeds_limit = len(hot_key_rows) > MAX_LISTED_HOT_KEYS
    return {
        name: {
            row[key] for row in hot_key_rows if exceeds_limit or row["_table"] == name
        }
        for name in tables
    }


def assign_strategies(
    key: str, hot_keys: Collection
) -> list[tuple[Column, PartitionStrategy]]:
    """Return (filter condition, strategy) pairs that together cover all values of `key`.

    If there are more than `MAX_LISTED_HOT_KEYS` hot keys, all keys use the skewed strategy.
    """
    if not hot_keys:
        return [(F.lit(True), TOGETHER)]
    if len(hot_keys) > MAX_LISTED_HOT_KEYS:
        return [(F.lit(True), SPREAD)]
    is_hot = F.col(key).isin(sorted(hot_keys)) | F.isnull(key)
    return [(~is_hot, TOGETHER), (is_hot, SPREAD)]


def choose_strategies(
    rows: DataFrame, key: str
) -> list[tuple[Column, PartitionStrategy]]:
    """Sample one table for hot keys and assign strategies; see `assign_strategies`."""
    return assign_strategies(key, sample_hot_keys({"rows": rows}, key)["rows"])


def run_per_key(
    rows: DataFrame,
    key: str,
    job: Callable[[DataFrame, PartitionStrategy], DataFrame],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a job that processes keys independently, using the appropriate strategy for each key.

    If `rows` is expensive to compute, pass its source table as `sample_from`.
    """
    strategies = choose_strategies(rows if sample_from is None else sample_from, key)
    return union_all(
        job(rows.filter(condition), strategy) for condition, strategy in strategies
    )
