"""Streaming queries over the `ledger_calls` source table.

A late-arriving call can change the outcome of other calls with the same state code. Each query
therefore journals its calls and replays each state code from the earliest time a batch can affect.
Earlier journal partitions are skipped, as are ledger rows that had already been granted by then.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterfeed.operators.joins import join_splittable, build_pushdown_filter
from rosterfeed.operators.versions import top_n_per_key
from rosterfeed.plans.ledger.calls import (
    FULFIL,
    REGISTER,
    DEFAULT_TTL_POLICY,
    TtlPolicy,
    filter_calls,
)
from rosterfeed.plans.ledger.replay import apply_in_order
from rosterfeed.plans.ledger.reports import HANDSHAKE_TIMEOUT, handshake_outcomes
from rosterfeed.sources.scratch import materialize
from rosterfeed.sources.tables import Batch, StoredTable
from rosterfeed.streaming.journal import CallJournal
from rosterfeed.streaming.runner import Schedule, start

STATE_KEY = ["state_code"]
LEDGER_SORT_COLUMNS = ["pending_until", "state_code"]


def maintain_ledger(
    calls_df: DataFrame,
    initial_df: DataFrame,
    ledger: StoredTable,
    journal: CallJournal,
    config: Schedule,
    ttl_policy: TtlPolicy = DEFAULT_TTL_POLICY,
) -> StreamingQuery:
    """Update `ledger` as if calls were applied in event-time order; read it with `read_ledger`.

    The first run seeds the ledger from `initial_df`. Rows are never purged.
    """
    if not ledger.exists():
        origin_key = _build_origin_key(
            F.lit(None), F.isnull("access_token"), F.col("expire_dt")
        )
        seed_df = initial_df.withColumn("origin", origin_key)
        ledger.replace(
            _with_pending_until(seed_df, ttl_policy), order=LEDGER_SORT_COLUMNS
        )

    def upsert_batch(batch_df: DataFrame, _: Batch) -> None:
        if (start_date := _get_lookback_start_date(batch_df)) is None:
            return
        journal.record(batch_df)
        state_filter = build_pushdown_filter(batch_df, "state_code")
        candidates_df = ledger.read().filter(
            state_filter & (F.col("pending_until") >= str(start_date))
        )
        pending_df = materialize(
            _get_pending_before_batch(
                _with_first_call_time(candidates_df, batch_df), ttl_policy
            )
        )
        recent_df = _get_recent_calls(
            journal.since(start_date, batch_df.schema).filter(state_filter), batch_df
        )
        replayed_df = apply_in_order(pending_df, recent_df, ttl_policy)
        new_origin_key = _build_origin_key(F.col("call_id"), F.lit(True), F.lit(None))
        updates_df = replayed_df.filter(~F.col("blocked").eqNullSafe(True)).withColumn(
            "origin", F.coalesce("origin", new_origin_key)
        )
        updates_df = _with_pending_until(
            updates_df.drop("blocked", "call_id"), ttl_policy
        )
        ledger.upsert(updates_df, [*STATE_KEY, "origin"], order=LEDGER_SORT_COLUMNS)

    return start(_filter_handshake_calls(calls_df), upsert_batch, config)


def read_ledger(ledger: StoredTable) -> DataFrame:
    """Read a ledger written by `maintain_ledger`, without its internal columns."""
    return ledger.read().drop("origin", "pending_until")


def track_handshake_outcomes(
    calls_df: DataFrame,
    outcomes_table: StoredTable,
    journal: CallJournal,
    config: Schedule,
    timeout: timedelta = HANDSHAKE_TIMEOUT,
) -> StreamingQuery:
    """Upsert the outcome of each request. A request is `timed_out` until its grant arrives."""

    def upsert_batch(batch_df: DataFrame, _: Batch) -> None:
        if (start_date := _get_lookback_start_date(batch_df, reach=timeout)) is None:
            outcomes_table.create(handshake_outcomes(batch_df, timeout).schema)
            return
        journal.record(batch_df)
        recent_df = _get_recent_calls(
            journal.since(start_date, batch_df.schema), batch_df, reach=timeout
        )
        outcomes_table.upsert(handshake_outcomes(recent_df, timeout), ["call_id"])

    return start(_filter_handshake_calls(calls_df), upsert_batch, config)


def _filter_handshake_calls(calls_df: DataFrame) -> DataFrame:
    return (
        filter_calls(calls_df, REGISTER, FULFIL)
        .dropna(subset=STATE_KEY)
        .drop("logged_at")
    )


def _get_lookback_start_date(
    batch_df: DataFrame, reach: timedelta = timedelta(0)
) -> date | None:
    """Return the date of the batch's earliest call minus `reach`, or None for an empty batch."""
    return batch_df.agg(F.to_date(F.min("called_at") - F.lit(reach))).first()[0]


def _with_pending_until(df: DataFrame, ttl_policy: TtlPolicy) -> DataFrame:
    """Add `pending_until`, the last date a row was pending; null if it was seeded with a token."""
    grant_date = F.to_date(F.col("expire_dt") - F.lit(ttl_policy.token))
    pending_until = F.when(
        F.isnull("access_token"), F.lit(str(date.max)).cast("date")
    ).otherwise(grant_date)
    return df.withColumn(
        "pending_until", F.when(F.col("origin.pending"), pending_until)
    )


def _with_first_call_time(df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter to the batch's state codes and add `since`, each one's first call time in it."""
    first_calls_df = batch_df.groupBy(*STATE_KEY).agg(F.min("called_at").alias("since"))
    return join_splittable(df, first_calls_df, STATE_KEY)


def _get_recent_calls(
    calls_df: DataFrame, batch_df: DataFrame, reach: timedelta = timedelta(0)
) -> DataFrame:
    """Return calls for each state code in the batch, from `reach` before its first call there."""
    is_recent = F.col("called_at") >= F.col("since") - F.lit(reach)
    return materialize(
        _with_first_call_time(calls_df, batch_df).filter(is_recent).drop("since")
    )


def _build_origin_key(call_id: Column, is_pending: Column, expiry: Column) -> Column:
    """Build a key from how a row entered the ledger, unique among rows a grant can update."""
    return F.struct(
        "state_code",
        call_id.cast("long").alias("call_id"),
        is_pending.alias("pending"),
        expiry.cast("timestamp_ntz").alias("expire_dt"),
    )


def _get_pending_before_batch(df: DataFrame, ttl_policy: TtlPolicy) -> DataFrame:
    """Return the rows that were pending just before `since`, with their values at that time.

    Two pending rows mark a state code as `blocked`, which no later call can change, so at most two
    are kept per state code.
    """
    since = F.col("since")
    existed = F.isnull("origin.call_id") | (F.col("entered_dt") < since)
    not_granted = F.isnull("access_token") | (
        F.col("expire_dt") - F.lit(ttl_policy.token) >= since
    )
    pending_df = df.filter(F.col("origin.pending") & existed & not_granted).drop(
        "since"
    )
    return top_n_per_key(pending_df, STATE_KEY, [F.asc("origin")], count=2).withColumns(
        {
            "access_token": F.lit(None).cast("string"),
            "expire_dt": F.col("origin.expire_dt"),
            "blocked": F.count("*").over(Window.partitionBy(*STATE_KEY)) > 1,
        }
    )
