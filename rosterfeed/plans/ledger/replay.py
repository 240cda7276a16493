"""Replay ledger calls with sequential semantics, without iterating over them.

A call's result depends on all earlier calls for its state, and calls may be heavily skewed to one
state. The rules are therefore running aggregates over a `Timeline`, which Spark can partition.

A call's position is (`called_at`, `call_id`). A row's `purged` column is the position of the call
that deletes it, so the row is live at exactly the positions before that.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rosterfeed.functions.text import empty_as_null
from rosterfeed.functions.times import ONE_MICROSECOND, timestamp_literal
from rosterfeed.operators.joins import join_splittable, union_all
from rosterfeed.operators.placement import PartitionStrategy, run_per_key
from rosterfeed.operators.timeline import Timeline, as_of_join, running_max, latest
from rosterfeed.operators.versions import top_n_per_key
from rosterfeed.plans.ledger.calls import (
    CHECK,
    FETCH,
    FULFIL,
    REGISTER,
    DEFAULT_TTL_POLICY,
    STATE_TIMELINE,
    TtlPolicy,
    filter_calls,
    distinct_calls,
    grant_calls,
    build_pending_rows,
)
from rosterfeed.plans.ledger.upkeep import INVALID, NO_ACTIVE_TOKEN, VALID, set_tokens
from rosterfeed.sources.scratch import materialize

_MIN_CALL_ID = -(1 << 63)
_GLOBAL_TIMELINE = Timeline([], "called_at", sliced=True)


def replay_calls(
    ledger: DataFrame, calls: DataFrame, ttl_policy: TtlPolicy = DEFAULT_TTL_POLICY
) -> DataFrame:
    """Return each call's `answer` when all calls are applied to the ledger in position order."""
    call_log, first_call_at, last_fulfil_at = _materialize_with_span(
        _deduplicate_calls(calls)
    )
    call_type = F.col("call_type")
    has_state = F.isnotnull("state_code")
    # No call sees a token that expired before the log starts, or purges a row entered since the cutoff.
    ledger = ledger.filter(
        F.isnull("access_token") | (F.col("expire_dt") >= first_call_at)
    )
    cutoff = last_fulfil_at - F.lit(ttl_policy.retention)
    purges = materialize(_purge_positions(ledger, call_log, cutoff, ttl_policy))
    stored_rows = _with_purge_position(ledger, "entered_dt", purges)

    is_state_call = has_state & (call_type.isin(REGISTER, CHECK) | F.col("is_grant"))
    is_purgeable = ((call_type == REGISTER) & (F.col("called_at") < cutoff)).eqNullSafe(
        True
    )
    purgeable_requests = _with_purge_position(
        call_log.filter(has_state & is_purgeable), "called_at", purges
    )
    events = [
        _last_pending_purges(stored_rows),
        purgeable_requests,
        call_log.filter(is_state_call & ~is_purgeable),
    ]
    resolved_calls = materialize(
        run_per_key(
            union_all(events),
            "state_code",
            _resolve_pending_state,
            sample_from=call_log,
        )
    )

    has_single_pending = F.col("sole")
    answer = (
        F.when(
            call_type == REGISTER, F.when(has_state, "Success").otherwise("No value")
        )
        .when(call_type == CHECK, F.when(has_single_pending, VALID).otherwise(INVALID))
        .when(
            call_type == FULFIL,
            F.when(has_single_pending, "Stored").otherwise("Skipped"),
        )
        .when(
            call_type == FETCH,
            F.when(F.col("has_token"), "Active").otherwise(NO_ACTIVE_TOKEN),
        )
        .otherwise("Error")
    )
    fetches = _resolve_fetches(
        stored_rows, resolved_calls, call_log.filter(call_type == FETCH), ttl_policy
    )
    other_calls = call_log.filter(
        call_type.isNull() | ~(is_state_call | (call_type == FETCH))
    )
    return union_all([resolved_calls, fetches, other_calls]).select(
        "call_id", call_type, answer.alias("answer")
    )


def apply_in_order(
    ledger: DataFrame, calls: DataFrame, ttl_policy: TtlPolicy = DEFAULT_TTL_POLICY
) -> DataFrame:
    """Apply register and fulfil calls to the ledger in position order, without purging.

    Without purges, a state that reaches two pending rows stays blocked permanently. Until then, a
    grant is accepted if and only if it immediately follows a request. New rows carry the `call_id`
    that registered them.
    """
    initial_counts = (
        ledger.filter(F.isnull("access_token")).groupBy("state_code").count()
    )
    requests = (
        distinct_calls(calls, REGISTER)
        .dropna()
        .withColumn("count", F.lit(1).cast("long"))
    )
    grants = (
        grant_calls(calls)
        .select("state_code", "called_at", "call_id", "access_token")
        .distinct()
    )

    # Pre-existing ledger rows have no originating call, so their `request` is a struct of null.
    def filter_accepted_grants(
        events: DataFrame, placement: PartitionStrategy
    ) -> DataFrame:
        timeline = placement.timeline(STATE_TIMELINE)
        adds_pending = F.isnotnull("count")
        events = timeline.before(
            events, waiting=latest(adds_pending), request=latest(F.struct("call_id"))
        )
        blocks_state = (F.col("count") > 1) | (adds_pending & F.col("waiting"))
        events = timeline.before(events, stuck=latest(F.when(blocks_state, True)))
        return events.filter(~adds_pending & F.col("waiting") & F.isnull("stuck"))

    events = union_all([initial_counts, requests, grants])
    tokens = run_per_key(
        events, "state_code", filter_accepted_grants, sample_from=calls
    )
    ledger_rows = union_all([ledger, build_pending_rows(calls)]).withColumn(
        "request", F.struct("call_id")
    )
    return set_tokens(ledger_rows, tokens, ["state_code", "request"], ttl_policy).drop(
        "request"
    )


def _call_position() -> Column:
    return F.struct("called_at", "call_id")


def _position_before(timestamp: Column) -> Column:
    """Return a position that sorts before all calls made at `timestamp`."""
    return F.struct(timestamp.alias("called_at"), F.lit(_MIN_CALL_ID).alias("call_id"))


def _purge_position_or_max() -> Column:
    return F.coalesce("purged", _position_before(timestamp_literal(datetime.max)))


def _deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls and drop the token column, since answers never depend on its value."""
    is_grant = (F.col("call_type") == FULFIL) & F.isnotnull("access_token")
    columns = [
        "call_id",
        "called_at",
        "call_type",
        "state_code",
        is_grant.alias("is_grant"),
    ]
    return empty_as_null(calls).select(*columns).distinct()


def _materialize_with_span(call_log: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Return the materialized log and its first call and last fulfil times (null if absent)."""
    observation = Observation()
    fulfilled_at = F.when(F.col("call_type") == FULFIL, F.col("called_at"))
    # Cast to string because Spark timestamps have a wider range than Python datetimes.
    first_call_at = F.min("called_at").cast("string").alias("first")
    last_fulfil_at = F.max(fulfilled_at).cast("string").alias("last")
    materialized = materialize(
        call_log.observe(observation, first_call_at, last_fulfil_at)
    )
    return materialized, *(
        F.lit(observation.get[metric]).cast("timestamp_ntz")
        for metric in ("first", "last")
    )


def _purge_positions(
    ledger: DataFrame, call_log: DataFrame, cutoff: Column, ttl_policy: TtlPolicy
) -> DataFrame:
    """Map each entry time before the cutoff to the first fulfil call after its retention ends."""
    registered = filter_calls(call_log, REGISTER).select(
        F.col("called_at").alias("entered_dt")
    )
    entry_times = ledger.select("entered_dt").unionByName(registered)
    entry_times = entry_times.filter(F.col("entered_dt") < cutoff).distinct()
    due_times = entry_times.withColumn(
        "called_at", F.col("entered_dt") + F.lit(ttl_policy.retention + ONE_MICROSECOND)
    )
    first_fulfils = (
        filter_calls(call_log, FULFIL)
        .groupBy("called_at")
        .agg(F.min("call_id").alias("call_id"))
    )
    purges = first_fulfils.select("called_at", _call_position().alias("purged"))
    joined = as_of_join(due_times, purges, _GLOBAL_TIMELINE.reversed())
    return joined.select("entered_dt", "purged").filter(F.isnotnull("purged"))


def _with_purge_position(
    df: DataFrame, entry_time_col: str, purges: DataFrame
) -> DataFrame:
    joined = join_splittable(
        df, purges.toDF(entry_time_col, "purged"), [entry_time_col], "left"
    )
    return joined.withColumn("purged", _purge_position_or_max())


def _last_pending_purges(stored_rows: DataFrame) -> DataFrame:
    """Return the two latest purge positions among each state's stored pending rows.

    Two are enough to distinguish zero, one and multiple pending rows. The result has no timestamp,
    so it sorts first on each state's timeline.
    """
    pending = stored_rows.filter(F.isnull("access_token")).select(
        "state_code", "purged"
    )
    latest_purges = top_n_per_key(pending, ["state_code"], [F.desc("purged")], count=2)
    return latest_purges.groupBy("state_code").agg(
        F.max("purged").alias("stored_last"),
        F.when(F.count("*") == 2, F.min("purged")).alias("stored_other"),
    )


def _resolve_pending_state(
    events: DataFrame, placement: PartitionStrategy
) -> DataFrame:
    """Flag calls whose state has exactly one pending row (`sole`) and add its purge position.

    Registered rows are purged in arrival order, so only a state's latest request (`newest`) and
    the previous one (`older`) matter. There are three cases:

    * No grant has been accepted yet. Every live row is pending, so counting them is enough.
    * The state is `in_step`: it had no pending rows at some point, and every request since then was
      followed by a grant before the next request. Only the latest can be pending, until `answered`.
    * Otherwise, an unanswered request blocks the latest one until it is purged.
    """
    timeline = placement.timeline(STATE_TIMELINE)
    is_request = F.col("call_type") == REGISTER
    is_grant = F.col("is_grant")

    def is_live(purge_col: str) -> Column:
        return F.coalesce(_call_position() < F.col(purge_col), F.lit(False))

    def is_true(flag_col: str) -> Column:
        return F.col(flag_col).eqNullSafe(True)

    events = timeline.before(
        events,
        newest=latest(F.when(is_request, _purge_position_or_max())),
        answered=latest(F.when(is_request | is_grant, is_grant)),
        stored_last=latest(F.col("stored_last")),
        stored_other=latest(F.col("stored_other")),
    )
    events = timeline.before(events, older=latest(F.when(is_request, F.col("newest"))))

    purge_cols = ("newest", "older", "stored_last", "stored_other")
    has_single_live = sum(is_live(name).cast("int") for name in purge_cols) == 1
    events = timeline.before(
        events, accepted=latest(F.when(is_grant & has_single_live, True))
    )

    clears_pending = is_grant & (
        has_single_live | (is_true("accepted") & ~is_live("older"))
    )
    follows_unanswered = is_request & ~is_true("answered")
    events = timeline.before(
        events,
        in_step=latest(F.when(clears_pending | follows_unanswered, clears_pending)),
    )

    has_single_pending = (
        F.when(~is_true("accepted"), has_single_live)
        .when(is_true("in_step"), is_live("newest") & ~is_true("answered"))
        .otherwise(is_live("newest") & ~is_live("older"))
    )
    purge_position = F.greatest(
        "newest", F.when(~is_true("accepted"), F.col("stored_last"))
    )
    call_cols = ["call_id", "called_at", "call_type", "state_code", "is_grant"]
    return events.dropna(subset=call_cols).select(
        *call_cols, has_single_pending.alias("sole"), purge_position.alias("purged")
    )


def _resolve_fetches(
    stored_rows: DataFrame,
    resolved_calls: DataFrame,
    fetches: DataFrame,
    ttl_policy: TtlPolicy,
) -> DataFrame:
    """Tell for each fetch whether an earlier token has neither expired nor been purged."""

    def valid_until(expiry: Column) -> Column:
        return F.least(_position_before(expiry), "purged")

    initial_coverage = stored_rows.dropna(subset=["access_token", "expire_dt"]).agg(
        F.max(valid_until(F.col("expire_dt"))).alias("until")
    )
    expiry = F.col("called_at") + F.lit(ttl_policy.token)
    # Tokens granted within one TTL window overlap and can be merged, unless purged before expiry.
    ttl_window = F.window(
        "called_at",
        f"{max(ttl_policy.token, ONE_MICROSECOND) // ONE_MICROSECOND} microseconds",
    )
    early_purge_key = F.when(
        F.col("purged") < _position_before(expiry), F.col("called_at")
    )
    grant_coverage = (
        resolved_calls.filter(F.col("is_grant") & F.col("sole"))
        .groupBy(ttl_window, early_purge_key)
        .agg(
            F.min(_call_position()).alias("first"),
            F.max(valid_until(expiry)).alias("until"),
        )
        .select("first.called_at", F.col("first.call_id").alias("grant_id"), "until")
    )
    time_points = (
        union_all([initial_coverage, grant_coverage, fetches.select("called_at")])
        .groupBy("called_at")
        .agg(F.max("until").alias("until"), F.min("grant_id").alias("grant_id"))
    )
    coverage = _GLOBAL_TIMELINE.before(time_points, covered=running_max(F.col("until")))
    # A token granted at the same timestamp as a fetch cannot have expired or been purged yet.
    has_token = (_call_position() < F.col("covered")) | (
        F.col("grant_id") < F.col("call_id")
    )
    return join_splittable(fetches, coverage, ["called_at"]).select(
        "call_id", "call_type", has_token.alias("has_token")
    )
