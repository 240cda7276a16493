"""Aggregate daily activity from a stream of `registrations` rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterfeed.functions.text import empty_as_null
from rosterfeed.plans.records import is_live_registration
from rosterfeed.sources.tables import Batch, StoredTable
from rosterfeed.streaming.runner import Schedule, deduplicate_stream, start

DAILY_ACTIVITY_KEY = ["status_day", "term_code"]
LATE_THRESHOLD = timedelta(days=7)


def maintain_daily_activity(
    registrations_df: DataFrame,
    table: StoredTable,
    config: Schedule,
    late_threshold: timedelta = LATE_THRESHOLD,
) -> StreamingQuery:
    """Maintain counts of distinct registrations per day and term in `table`.

    A row recorded more than `late_threshold` after its status date is counted only as late.
    Lateness is based on the row's own timestamps, not on processing time.
    """

    def merge_counts(counts_df: DataFrame, batch: Batch) -> None:
        combined_df = (
            counts_df.unionByName(table.read()) if table.exists() else counts_df
        )
        sums = (
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name not in DAILY_ACTIVITY_KEY
        )
        table.replace(combined_df.groupBy(*DAILY_ACTIVITY_KEY).agg(*sums), batch=batch)

    valid_df = empty_as_null(registrations_df).dropna(subset=["term_code", "rsts_date"])
    return start(
        deduplicate_stream(valid_df),
        merge_counts,
        config,
        lambda df: _aggregate_daily_counts(df, late_threshold),
    )


def _aggregate_daily_counts(
    registrations_df: DataFrame, late_threshold: timedelta
) -> DataFrame:
    delay = F.col("activity_date") - F.col("rsts_date")
    category = (
        F.when(delay > F.lit(late_threshold), "late")
        .when(is_live_registration(), "live")
        .otherwise("other")
    )
    live_credits = F.coalesce(F.when(category == "live", F.col("credit_hr")), F.lit(0))
    return registrations_df.groupBy(
        F.to_date("rsts_date").alias("status_day"), "term_code"
    ).agg(
        *(
            F.count_if(category == name).alias(f"{name}_rows")
            for name in ("live", "other", "late")
        ),
        F.sum(live_credits).alias("live_credits"),
    )
