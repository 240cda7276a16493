"""Diff and merge table snapshots using exact, null-safe row comparison."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.times import timestamp_literal
from rosterfeed.operators.joins import union_all


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows of both DataFrames, flagged with `in_before` and `in_after`."""
    combined = before.withColumn("_after", F.lit(False)).unionByName(
        after.withColumn("_after", F.lit(True))
    )
    return combined.groupBy(*before.columns).agg(
        F.bool_or(~F.col("_after")).alias("in_before"),
        F.bool_or("_after").alias("in_after"),
    )


def changed_keys(diff: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return before, after, added and removed row counts per changed key in `compare_rows` output."""
    in_before = F.col("in_before")
    in_after = F.col("in_after")
    counts = diff.groupBy(*keys).agg(
        F.count_if(in_before).alias("rows_before"),
        F.count_if(in_after).alias("rows_after"),
        F.count_if(in_after & ~in_before).alias("rows_added"),
        F.count_if(in_before & ~in_after).alias("rows_removed"),
    )
    return counts.filter(F.col("rows_added") + F.col("rows_removed") > 0)


def classify_change(
    added_label: str, removed_label: str, updated_label: Column | str
) -> Column:
    """Label a `changed_keys` row according to whether its key was added, removed or updated."""
    return (
        F.when(F.col("rows_before") == 0, added_label)
        .when(F.col("rows_after") == 0, removed_label)
        .otherwise(updated_label)
    )


def merge_snapshot(
    history: DataFrame | None, snapshot: DataFrame, snapshot_time: datetime
) -> DataFrame:
    """Merge a full snapshot into an SCD Type 2 history with `valid_from` and `valid_to`.

    New rows are opened at `snapshot_time`, and open rows missing from the snapshot are closed at
    that time. All other rows are unchanged. The merge is idempotent.
    """
    snapshot_ts = timestamp_literal(snapshot_time)
    current = snapshot.withColumns({"valid_from": snapshot_ts, "_seen": F.lit(True)})
    if history is not None:
        open_rows = history.filter(F.isnull("valid_to")).withColumn(
            "_seen", F.lit(False)
        )
        current = union_all([current, open_rows])
    merged = current.groupBy(*snapshot.columns).agg(
        F.min("valid_from").alias("valid_from"),
        F.when(~F.bool_or("_seen"), snapshot_ts).alias("valid_to"),
    )
    return (
        merged
        if history is None
        else merged.unionByName(history.dropna(subset=["valid_to"]))
    )
