"""Predefined ledger queries over a directory of source tables. Outputs go to scratch storage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterfeed.plans.defaults import AS_OF, create_scratch_table
from rosterfeed.plans.ledger import daily, replay, reports, upkeep
from rosterfeed.sources.catalog import Sources


def ledger_register_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stored copy of the ledger with all register calls appended."""
    table = create_scratch_table(spark, "ledger")
    table.replace(_load_ledger(spark, data_dir))
    upkeep.register_requests(table, _load_calls(spark, data_dir))
    return table.read()


def ledger_validate_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each check call after registering all requests."""
    calls = _load_calls(spark, data_dir)
    return upkeep.validate_states(
        upkeep.with_pending_rows(_load_ledger(spark, data_dir), calls), calls
    )


def ledger_fulfil_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ledger after applying all requests, then all grants, as one batch."""
    calls = _load_calls(spark, data_dir)
    table = create_scratch_table(spark, "ledger")
    table.replace(upkeep.with_pending_rows(_load_ledger(spark, data_dir), calls))
    table.replace(upkeep.fulfil_grants(table.read(), calls))
    return table.read()


def ledger_purge(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the stored ledger after purging rows older than the retention period."""
    table = create_scratch_table(spark, "ledger")
    table.replace(upkeep.purge_ledger(_load_ledger(spark, data_dir), as_of))
    return table.read()


def ledger_active_token(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the number of unexpired tokens and the token that expires last."""
    return upkeep.get_active_token(_load_ledger(spark, data_dir), as_of)


def ledger_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply daily call batches to a stored ledger, submitting one twice, and return a summary."""
    table = create_scratch_table(spark, "ledger")
    table.replace(_load_ledger(spark, data_dir))
    verdicts_table = create_scratch_table(spark, "verdicts")
    days_table = create_scratch_table(spark, "days")
    summary = daily.run_daily(
        table,
        _load_calls(spark, data_dir),
        verdicts_table,
        days_table,
        retry_drill=True,
    )
    table.expire()
    return summary


def ledger_call_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected response to each logged call."""
    return replay.replay_calls(
        _load_ledger(spark, data_dir), _load_calls(spark, data_dir)
    )


def ledger_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time intervals with and without an active token."""
    return reports.token_coverage_intervals(_load_ledger(spark, data_dir))


def ledger_blocked_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states with multiple pending requests and when purging will unblock them."""
    ledger = upkeep.with_pending_rows(
        _load_ledger(spark, data_dir), _load_calls(spark, data_dir)
    )
    return reports.find_blocked_states(ledger)


def ledger_handshake_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily funnel from request through check to grant."""
    return reports.handshake_funnel(_load_calls(spark, data_dir))


def _load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources.from_folder(spark, data_dir).table("grant_ledger")


def _load_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources.from_folder(spark, data_dir).raw("ledger_calls")
