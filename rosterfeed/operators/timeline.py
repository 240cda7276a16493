"""Skew-tolerant running aggregates over each key's rows in time order.

Regular keys use a plain window. Hot keys are range-partitioned into slices on the full sort order,
so slices are about equal in size even if timestamps are clustered. Each slice is scanned
independently, and only one row per slice is brought together to carry the running value forward.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterfeed.operators.joins import union_all

# Slices are hash-partitioned across tasks, which balances the load only with enough slices.
MIN_SLICES = 48


@dataclass(frozen=True)
class RunningAggregate:
    """An input column, its aggregate function, and a function to merge consecutive results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Define a running sum, which is null before the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda earlier, later: F.coalesce(earlier + later, earlier, later)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum."""
    return RunningAggregate(value, F.max, F.greatest)


def latest(value: Column) -> RunningAggregate:
    """Define a forward fill, which yields the most recent non-null value."""
    return RunningAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda earlier, later: F.coalesce(later, earlier),
    )


@dataclass(frozen=True)
class Timeline:
    """Per-key row ordering: by `time`, then by `ties`, which must break all remaining ties.

    If `sliced` is set, no task processes more than one slice of a key, or one row from each of its
    slices. A timeline without keys spans the whole table and should always be sliced.
    """

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()
    sliced: bool = False
    backwards: bool = False

    def reversed(self) -> Timeline:
        """Return a copy with the time order reversed. The tie-breaker order is unchanged."""
        return replace(self, backwards=not self.backwards)

    def before(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates over the preceding rows, excluding the current row."""
        return self._scan(df, aggregates, -1)

    def through(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates up to and including the current row."""
        return self._scan(df, aggregates, Window.currentRow)

    @property
    def _order(self) -> list[Column | str]:
        return [F.desc(self.time) if self.backwards else F.asc(self.time), *self.ties]

    def _window(
        self, extra_keys: Sequence[Column | str], frame_end: int | None = None
    ) -> WindowSpec:
        window = Window.partitionBy(*self.keys, *extra_keys).orderBy(*self._order)
        return (
            window
            if frame_end is None
            else window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def _scan(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate], frame_end: int
    ) -> DataFrame:
        if self.sliced:
            return self._scan_slices(df, aggregates, frame_end)
        window = self._window([], frame_end)
        return df.withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            return df.repartitionByRange(*self._order)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartitionByRange(
            max(num_partitions, MIN_SLICES), *self.keys, *self._order
        )

    def _scan_slices(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate], frame_end: int
    ) -> DataFrame:
        sliced_df = self._in_ranges(df).withColumn("_slice", F.spark_partition_id())
        is_slice_end = F.col("_closes")
        # The last rows of a key's slices share a window partition; other rows stay in their slice.
        carry_window = self._window(
            [is_slice_end, F.when(~is_slice_end, F.col("_slice"))], -1
        )
        slice_window = Window.partitionBy(*self.keys, "_slice")

        local_exprs = {
            "_closes": F.lead(F.lit(False), 1, True).over(self._window(["_slice"]))
        }
        carry_exprs, combined_exprs = {}, {}
        for name, agg in aggregates.items():
            carry_col = f"_carry_{name}"
            agg_expr = agg.aggregate(agg.value)
            local_exprs[name] = agg_expr.over(self._window(["_slice"], frame_end))
            local_exprs[carry_col] = F.when(
                local_exprs["_closes"], agg_expr.over(self._window(["_slice"], 0))
            )
            carry_exprs[carry_col] = agg.aggregate(F.col(carry_col)).over(carry_window)
            combined_exprs[name] = agg.combine(
                F.first(carry_col, True).over(slice_window), F.col(name)
            )
        result_df = (
            sliced_df.withColumns(local_exprs)
            .withColumns(carry_exprs)
            .withColumns(combined_exprs)
        )
        return result_df.drop("_slice", "_closes", *carry_exprs)


def as_of_join(
    probe_df: DataFrame, versions_df: DataFrame, timeline: Timeline
) -> DataFrame:
    """Join each probe row to its key's latest version at or before the probe's time.

    A reversed timeline matches the first version at or after that time. Unmatched rows get nulls.
    `versions_df` must have one row per key and time. Implemented as a union and forward fill,
    which avoids a range join.
    """
    join_keys = [*timeline.keys, timeline.time]
    value_cols = [name for name in versions_df.columns if name not in join_keys]
    unioned_df = union_all(
        [
            probe_df,
            versions_df.select(*join_keys, F.struct(*value_cols).alias("_version")),
        ]
    )
    unioned_df = unioned_df.withColumn("_is_probe", F.isnull("_version"))
    fill_timeline = replace(timeline, ties=["_is_probe", *timeline.ties])
    filled_df = fill_timeline.through(unioned_df, _found=latest(F.col("_version")))
    return filled_df.filter("_is_probe").select(*probe_df.columns, "_found.*")
