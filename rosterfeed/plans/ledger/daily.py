"""Incrementally update the stored ledger from daily batches of calls."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterfeed.operators.joins import union_all
from rosterfeed.plans.ledger import upkeep
from rosterfeed.plans.steps import step
from rosterfeed.sources.scratch import new_scratch_path
from rosterfeed.sources.tables import Batch, StoredTable

SUMMARY_SCHEMA = """
    batch_day date, registered long, valid_checks long, invalid_checks long, purged long,
    granted long, ledger_rows long, active_rows long, access_token string
"""


def run_daily(
    ledger: StoredTable,
    calls: DataFrame,
    check_results: StoredTable,
    summary: StoredTable,
    retry_drill: bool = False,
) -> DataFrame:
    """Apply calls in daily batches, append a `SUMMARY_SCHEMA` row per day, and return the summary.

    Each day has four stages that share only the stored ledger: register, check, fulfil, and a
    fetch at midnight at the end of the day. All check results are written to `check_results`.
    With `retry_drill`, the first day's requests are replayed after the second day's to exercise
    idempotency; the replay adds no rows.

    Pass complete days only, as each day is applied once. An interrupted run can be restarted: it
    skips completed days and stages, and the interrupted day's row counts only the remaining work.
    """
    spark = ledger.spark
    staging_path = new_scratch_path(spark, "calls")
    daily_calls = calls.withColumn("batch_day", F.to_date("called_at"))
    daily_calls.write.parquet(staging_path, partitionBy="batch_day")
    daily_calls = spark.read.schema(daily_calls.schema).parquet(staging_path)
    days = sorted(
        day for (day,) in daily_calls.select("batch_day").dropna().distinct().collect()
    )

    def get_calls(day: date) -> DataFrame:
        return daily_calls.filter(F.col("batch_day") == str(day))

    summary.create(StructType.fromDDL(SUMMARY_SCHEMA))
    for day_index, day in enumerate(days):
        if summary.has_applied(Batch(str(day))):
            continue
        with step(f"ledger calls of {day}"):
            initial_row_count = ledger.read().count()
            upkeep.register_requests(ledger, get_calls(day), str(day))
            if retry_drill and day_index == 1:
                upkeep.register_requests(ledger, get_calls(days[0]), str(days[0]))
            after_register = ledger.read()
            checks = upkeep.check_states(
                ledger, get_calls(day), check_results, str(day)
            )
            purged_at = upkeep.store_grants(ledger, get_calls(day), str(day))
            after_purge = (
                upkeep.purge_ledger(after_register, purged_at)
                if purged_at
                else after_register
            )
            day_summary = _summarise_day(
                day,
                initial_row_count,
                after_register,
                checks,
                after_purge,
                ledger.read(),
            )
            summary.append(day_summary, Batch(str(day)))
    return summary.read()


def _summarise_day(
    day: date,
    initial_row_count: int,
    after_register: DataFrame,
    checks: DataFrame,
    after_purge: DataFrame,
    after_grants: DataFrame,
) -> DataFrame:
    """Build the day's summary row from ledger snapshots after registration, purge and grants."""
    is_valid = F.col("verdict") == upkeep.VALID
    metrics = [
        after_register.agg(F.count("*").alias("requested")),
        checks.agg(
            F.count_if(is_valid).alias("valid"), F.count_if(~is_valid).alias("invalid")
        ),
        after_purge.agg(F.count("access_token").alias("old_tokens")),
        after_grants.agg(
            F.count("*").alias("rows"), F.count("access_token").alias("tokens")
        ),
        upkeep.get_active_token(
            after_grants, datetime.combine(day + timedelta(days=1), time())
        ),
    ]
    all_metrics = union_all(metrics)
    return all_metrics.agg(
        *(F.max(name).alias(name) for name in all_metrics.columns)
    ).select(
        F.lit(str(day)).cast("date").alias("batch_day"),
        (F.col("requested") - initial_row_count).alias("registered"),
        F.col("valid").alias("valid_checks"),
        F.col("invalid").alias("invalid_checks"),
        (F.col("requested") - F.col("rows")).alias("purged"),
        (F.col("tokens") - F.col("old_tokens")).alias("granted"),
        F.col("rows").alias("ledger_rows"),
        "active_rows",
        "access_token",
    )
