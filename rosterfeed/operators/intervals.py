"""Validity interval operators. Overlaps are found with a sweep line instead of a self-join."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterfeed.operators.joins import join_splittable
from rosterfeed.operators.timeline import Timeline, latest, total


def with_validity(history_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add `version_no` (dense rank by time per key) and `valid_to` (the key's next timestamp)."""
    if not timeline.sliced:
        window = Window.partitionBy(*timeline.keys).orderBy(timeline.time)
        version_no = F.dense_rank().over(window)
        lead_time = F.lead(timeline.time).over(window)
        ranked_df = history_df.withColumns(
            {"version_no": version_no.cast("long"), "valid_to": lead_time}
        )
        # Among rows with the same timestamp, `lead` returns a later one only for the last row.
        next_time = F.nullif(F.max("valid_to").over(window), timeline.time)
        return ranked_df.withColumn("valid_to", next_time)
    join_keys = [*timeline.keys, timeline.time]
    versions_df = timeline.through(
        history_df.select(*join_keys).distinct(), version_no=total(F.lit(1))
    )
    versions_df = timeline.reversed().before(
        versions_df, valid_to=latest(F.col(timeline.time))
    )
    return join_splittable(history_df, versions_df, join_keys)


def interval_steps(
    intervals_df: DataFrame, timeline: Timeline, start_col: str, end_col: str
) -> DataFrame:
    """Emit a `step` of +1 at each interval's start and -1 at its end, unless it is open-ended."""
    endpoints = F.array(
        F.struct(F.col(start_col).alias(timeline.time), F.lit(1).alias("step")),
        F.struct(F.col(end_col).alias(timeline.time), F.lit(-1).alias("step")),
    )
    return intervals_df.select(*timeline.keys, F.inline(endpoints)).dropna(
        subset=[timeline.time]
    )


def sweep_line(
    steps_df: DataFrame, timeline: Timeline, measures: Sequence[str] = ()
) -> DataFrame:
    """Return the net `step` and the running count of open intervals (`depth`) per key and time."""
    net_steps_df = steps_df.groupBy(*timeline.keys, timeline.time).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("step", *measures))
    )
    return timeline.through(net_steps_df, depth=total(F.col("step")))


def merge_interval_steps(steps_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals and return the resulting steps."""
    depth, step = F.col("depth"), F.col("step")
    merged_step = (depth > 0).cast("int") - (depth - step > 0).cast("int")
    merged_df = sweep_line(steps_df, timeline).select(
        *timeline.keys, timeline.time, merged_step.alias("step")
    )
    return merged_df.filter(step != 0)


def segment_by_depth(
    steps_df: DataFrame,
    timeline: Timeline,
    label_fn: Callable[[Column], Column],
    measures: Sequence[str] = (),
) -> DataFrame:
    """Split each key's timeline into maximal segments in which `label_fn(depth)` is constant.

    Each segment has `stretch_start`, `stretch_end` (null for the last), `label`, its maximum depth
    as `peak`, and the sums of `measures` over its steps. The period before the first label change
    is excluded.
    """
    depth, time = F.col("depth"), F.col(timeline.time)
    is_segment_start = ~label_fn(depth).eqNullSafe(label_fn(depth - F.col("step")))
    depths_df = timeline.through(
        sweep_line(steps_df, timeline, measures),
        stretch_start=latest(F.when(is_segment_start, time)),
    )
    grouped = depths_df.dropna(subset=["stretch_start"]).groupBy(
        *timeline.keys,
        F.col("stretch_start").alias(timeline.time),
        label_fn(depth).alias("label"),
    )
    segments_df = grouped.agg(
        F.max(depth).alias("peak"), *(F.sum(name).alias(name) for name in measures)
    )
    with_end_df = timeline.reversed().before(segments_df, stretch_end=latest(time))
    return with_end_df.withColumnRenamed(timeline.time, "stretch_start")
