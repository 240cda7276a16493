"""Batch ledger maintenance: each function applies a whole batch of calls at once."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.times import timestamp_literal
from rosterfeed.operators.joins import join_splittable
from rosterfeed.operators.versions import top_n_per_key
from rosterfeed.plans.ledger.calls import (
    CHECK,
    FULFIL,
    REGISTER,
    DEFAULT_TTL_POLICY,
    TtlPolicy,
    filter_calls,
    distinct_calls,
    grant_calls,
    build_pending_rows,
)
from rosterfeed.sources.scratch import materialize
from rosterfeed.sources.tables import Batch, StoredTable

log = logging.getLogger(__name__)

# Response values that callers depend on.
VALID = "Valid"
INVALID = "Invalid"
NO_ACTIVE_TOKEN = "NoActive"


def with_pending_rows(ledger: DataFrame, calls: DataFrame) -> DataFrame:
    """Add a pending row to the ledger per register call. A state may be registered repeatedly."""
    return ledger.unionByName(build_pending_rows(calls).drop("call_id"))


def register_requests(
    table: StoredTable, calls: DataFrame, batch_id: str | None = None
) -> int:
    """Append register calls to a stored ledger and return the number skipped for having no state.

    The write is idempotent per `batch_id`, no matter how much later the batch is resubmitted.
    """
    table.append(
        build_pending_rows(calls).drop("call_id"), _make_batch(REGISTER, batch_id)
    )
    skipped_count = (
        distinct_calls(calls, REGISTER).filter(F.isnull("state_code")).count()
    )
    log.info("%d register call(s) were skipped for lack of a state", skipped_count)
    return skipped_count


def check_states(
    table: StoredTable,
    calls: DataFrame,
    verdicts_table: StoredTable,
    batch_id: str | None = None,
) -> DataFrame:
    """Validate check calls against a stored ledger and append the verdicts, once per `batch_id`."""
    verdicts = materialize(validate_states(table.read(), calls))
    verdicts_table.append(verdicts, _make_batch(CHECK, batch_id))
    return verdicts


def store_grants(
    table: StoredTable,
    calls: DataFrame,
    batch_id: str | None = None,
    ttl_policy: TtlPolicy = DEFAULT_TTL_POLICY,
) -> datetime | None:
    """Purge the ledger and apply the fulfil calls' grants in one commit, once per `batch_id`.

    Returns the purge timestamp, or None if the ledger was left unchanged.
    """
    batch = _make_batch(FULFIL, batch_id)
    if table.has_applied(batch) or (last_fulfil_at := _last_fulfil_time(calls)) is None:
        return None
    table.replace(
        _apply_grants(
            purge_ledger(table.read(), last_fulfil_at, ttl_policy), calls, ttl_policy
        ),
        batch=batch,
    )
    return last_fulfil_at


def validate_states(ledger: DataFrame, calls: DataFrame) -> DataFrame:
    """Return a verdict per check call: valid only if its state has exactly one pending row."""
    checks = distinct_calls(calls, CHECK)
    return join_splittable(
        checks, _pending_counts(ledger), ["state_code"], "left"
    ).select(
        "call_id",
        "state_code",
        F.coalesce("pending_rows", F.lit(0)).alias("pending_rows"),
        F.when(F.col("pending_rows") == 1, VALID).otherwise(INVALID).alias("verdict"),
    )


def purge_ledger(
    ledger: DataFrame, as_of: datetime, ttl_policy: TtlPolicy = DEFAULT_TTL_POLICY
) -> DataFrame:
    """Drop rows older than the retention period. Rows with a null entry time are kept."""
    entered_at = F.col("entered_dt")
    return ledger.filter(
        entered_at.isNull()
        | (entered_at >= timestamp_literal(as_of - ttl_policy.retention))
    )


def fulfil_grants(
    ledger: DataFrame, calls: DataFrame, ttl_policy: TtlPolicy = DEFAULT_TTL_POLICY
) -> DataFrame:
    """Purge as of the last fulfil call, then apply each state's first grant to its pending row.

    States with multiple pending rows are skipped, and existing tokens are never overwritten.
    Without fulfil calls the ledger is unchanged.
    """
    last_fulfil_at = _last_fulfil_time(calls)
    return (
        _apply_grants(
            purge_ledger(ledger, last_fulfil_at, ttl_policy), calls, ttl_policy
        )
        if last_fulfil_at
        else ledger
    )


def _apply_grants(
    ledger: DataFrame, calls: DataFrame, ttl_policy: TtlPolicy
) -> DataFrame:
    eligible_states = _pending_counts(ledger).filter(F.col("pending_rows") == 1)
    first_grants = top_n_per_key(
        grant_calls(calls), ["state_code"], [F.asc("called_at"), F.asc("call_id")]
    )
    accepted_grants = first_grants.join(eligible_states, "state_code", "left_semi")
    return set_tokens(ledger, accepted_grants, ["state_code"], ttl_policy)


def set_tokens(
    ledger: DataFrame,
    accepted_grants: DataFrame,
    join_keys: list[str],
    ttl_policy: TtlPolicy,
) -> DataFrame:
    """Set the token and expiry on pending rows that match an accepted grant (at most one each)."""
    tokens = accepted_grants.select(
        *join_keys,
        F.col("access_token").alias("new_token"),
        (F.col("called_at") + F.lit(ttl_policy.token)).alias("new_expiry"),
    )
    is_pending = F.isnull("access_token")
    updated = join_splittable(
        ledger.filter(is_pending), tokens, join_keys, "left"
    ).withColumns(
        {
            "access_token": F.col("new_token"),
            "expire_dt": F.coalesce("new_expiry", "expire_dt"),
        }
    )
    return ledger.filter(~is_pending).unionByName(updated.select(*ledger.columns))


def get_active_token(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the number of unexpired tokens and the token that expires last."""
    active = ledger.filter(
        F.isnotnull("access_token") & (F.col("expire_dt") > timestamp_literal(as_of))
    )
    latest_token = F.max(F.struct("expire_dt", "access_token"))["access_token"]
    return active.agg(
        F.count("*").alias("active_rows"),
        F.coalesce(latest_token, F.lit(NO_ACTIVE_TOKEN)).alias("access_token"),
    )


def _make_batch(call_type: str, batch_id: str | None) -> Batch | None:
    return Batch(f"{call_type} {batch_id}") if batch_id else None


def _last_fulfil_time(calls: DataFrame) -> datetime | None:
    return filter_calls(calls, FULFIL).agg(F.max("called_at")).first()[0]


def _pending_counts(ledger: DataFrame) -> DataFrame:
    pending = ledger.filter(F.isnull("access_token"))
    return pending.groupBy("state_code").agg(F.count("*").alias("pending_rows"))
