"""Ledger call log filters and TTL settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.text import empty_as_null
from rosterfeed.operators.timeline import Timeline

REGISTER = "register"
CHECK = "check"
FULFIL = "fulfil"
FETCH = "fetch"

# The order in which calls are applied within each `state_code`.
STATE_TIMELINE = Timeline(["state_code"], "called_at", ["call_id"], sliced=True)


@dataclass(frozen=True)
class TtlPolicy:
    """Row retention period, measured from entry, and token TTL (0.99 days by default)."""

    retention: timedelta = timedelta(days=30)
    token: timedelta = timedelta(seconds=85_536)


DEFAULT_TTL_POLICY = TtlPolicy()


def filter_calls(calls: DataFrame, *call_types: str) -> DataFrame:
    """Filter calls by type and convert '' to null. Redelivered calls are not deduplicated."""
    return empty_as_null(calls.filter(F.col("call_type").isin(*call_types)))


def distinct_calls(calls: DataFrame, call_type: str) -> DataFrame:
    """Return the distinct (`call_id`, `called_at`, `state_code`) rows for one call type."""
    return (
        filter_calls(calls, call_type)
        .select("call_id", "called_at", "state_code")
        .distinct()
    )


def grant_calls(calls: DataFrame) -> DataFrame:
    """Return the fulfil calls that have both a state code and an access token."""
    return filter_calls(calls, FULFIL).dropna(subset=["state_code", "access_token"])


def build_pending_rows(calls: DataFrame) -> DataFrame:
    """Build a pending ledger row for each register call with a state code, keeping `call_id`."""
    requests = distinct_calls(calls, REGISTER).dropna(subset=["state_code"])
    return requests.select(
        "state_code",
        F.col("called_at").alias("entered_dt"),
        F.lit(None).cast("string").alias("access_token"),
        F.lit(None).cast("timestamp_ntz").alias("expire_dt"),
        "call_id",
    )
