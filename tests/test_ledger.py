"""Tests for the ledger batch jobs. All state codes and tokens are synthetic."""

import random
from datetime import datetime, timedelta
from itertools import product

import pytest

from rosterfeed import Sources
from rosterfeed.operators.placement import HOT_KEY_SETTING
from rosterfeed.plans.ledger import queries, replay, upkeep
from tests.ledger_by_hand import RETENTION, TOKEN_TTL, reference_apply_calls
from tests.support import (
    to_multiset,
    read_records,
    count_shuffled_rows,
    get_sample_data_path,
    settings,
)

NOW = datetime(2025, 10, 1)
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)


def make_calls(*calls):
    """Build call records with sequential IDs from (time, type, state, token) tuples."""
    columns = ("called_at", "call_type", "state_code", "access_token")
    return [
        dict(zip(columns, call), call_id=call_id) for call_id, call in enumerate(calls)
    ]


def test_replay_matches_sequential_reference(spark, data_dir):
    records = read_records(data_dir, "grant_ledger"), read_records(
        data_dir, "ledger_calls"
    )
    expected, _ = reference_apply_calls(*records, purging=True)
    assert to_multiset(queries.ledger_call_replay(spark, data_dir)) == to_multiset(
        expected
    )


def test_apply_in_order_matches_sequential_reference(spark, data_dir):
    sources = Sources.from_folder(spark, data_dir)
    records = read_records(data_dir, "grant_ledger"), read_records(
        data_dir, "ledger_calls"
    )
    ledger_df = replay.apply_in_order(
        sources.table("grant_ledger"), sources.raw("ledger_calls")
    )
    assert to_multiset(ledger_df.drop("call_id")) == to_multiset(
        reference_apply_calls(*records, purging=False)[1]
    )


@pytest.mark.parametrize("hot_key_rows", [1, 10**6], ids=["spread", "together"])
def test_replay_matches_reference_for_sequences_exceeding_retention(
    spark, make_sources, hot_key_rows
):
    """Cover every seven-call register/fulfil sequence, with a check and a fetch after each call.

    Each sequence uses its own state code and random initial ledger rows.
    """
    rng, ledger, calls = random.Random(4), [], []
    entry_times = [None, NOW - 25 * DAY, NOW, NOW + 20 * DAY]
    for i, call_types in enumerate(product(["register", "fulfil"], repeat=7)):
        state, now = f"state{i}", NOW
        for entered_dt in rng.choices(entry_times, k=rng.choice([0, 0, 1, 1, 2, 3])):
            ledger.append({"state_code": state, "entered_dt": entered_dt})
        for call_type in call_types:
            now += rng.choice([0, 1, 16, 30]) * DAY
            calls += [
                (now, call_type, state, "made-up"),
                (now, "check", state),
                (now + DAY, "fetch"),
            ]
    sources = make_sources(grant_ledger=ledger, ledger_calls=make_calls(*calls))
    with settings(spark, {HOT_KEY_SETTING: hot_key_rows}):
        answers_df = replay.replay_calls(
            sources.table("grant_ledger"), sources.raw("ledger_calls")
        )
    assert to_multiset(answers_df) == to_multiset(
        reference_apply_calls(ledger, make_calls(*calls), purging=True)[0]
    )


def test_purge_unblocks_state_for_later_grants(make_sources):
    events = [
        (0, "fulfil"),
        (0, "register"),
        (16, "register"),
        (30, "fulfil"),
        (31, "fulfil"),
    ]
    events += [(32, "register"), (32, "fulfil")]
    calls = make_calls(
        *((NOW + days * DAY, call_type, "a", "made-up") for days, call_type in events)
    )
    sources = make_sources(grant_ledger=[{"state_code": "a"}], ledger_calls=calls)
    answers_df = replay.replay_calls(
        sources.table("grant_ledger"), sources.raw("ledger_calls")
    )
    fulfil_answers = [
        row.answer for row in sorted(answers_df.collect()) if row.call_type == "fulfil"
    ]
    assert fulfil_answers == ["Stored", "Skipped", "Stored", "Stored"]


def test_token_can_be_purged_before_expiry(make_sources):
    calls = make_calls(
        (NOW, "fetch"),
        (NOW, "fulfil", "old", "made-up"),
        (NOW + SECOND, "fetch"),
        (NOW + SECOND, "fulfil"),
        (NOW + SECOND, "fetch"),
    )
    ledger = [{"state_code": "old", "entered_dt": NOW - RETENTION}]
    sources = make_sources(grant_ledger=ledger, ledger_calls=calls)
    answers_df = replay.replay_calls(
        sources.table("grant_ledger"), sources.raw("ledger_calls")
    )
    ordered_answers = [row.answer for row in sorted(answers_df.collect())]
    assert ordered_answers == ["NoActive", "Stored", "Active", "Skipped", "NoActive"]


def run_replay(sources):
    return replay.replay_calls(
        sources.table("grant_ledger"), sources.raw("ledger_calls")
    )


def count_replay_shuffled_rows(sources):
    baseline = count_shuffled_rows(sources.spark)
    with settings(sources.spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        run_replay(sources).collect()
    return count_shuffled_rows(sources.spark) - baseline


def test_replay_skips_purge_lookup_for_expired_tokens_and_recent_requests(make_sources):
    entry_times = [NOW - 40 * DAY + n * SECOND for n in range(1000)]
    token_fields = {"state_code": "old", "access_token": "made-up"}
    ledger = [
        {**token_fields, "entered_dt": ts, "expire_dt": ts + DAY} for ts in entry_times
    ]
    requests = [(NOW + n * SECOND, "register", f"state{n}") for n in range(1000)]
    calls = make_calls(*requests, (NOW + DAY, "fulfil"))
    # Calls are shuffled twice: once to deduplicate redeliveries and once to partition by state.
    assert (
        count_replay_shuffled_rows(
            make_sources(grant_ledger=ledger, ledger_calls=calls)
        )
        < 2_100
    )


def test_overlapping_token_intervals_are_merged_before_scan(make_sources):
    ledger = [{"state_code": f"state{n}"} for n in range(1000)]
    grants = [(NOW + n * SECOND, "fulfil", f"state{n}", "made-up") for n in range(1000)]
    calls = make_calls(*grants, (NOW + DAY, "fetch"))
    shuffled_when_skipped = count_replay_shuffled_rows(make_sources(ledger_calls=calls))
    shuffled_when_stored = count_replay_shuffled_rows(
        make_sources(grant_ledger=ledger, ledger_calls=calls)
    )
    # Colocating a pending row with its state's calls takes three shuffles; its token adds no rows.
    assert shuffled_when_stored - shuffled_when_skipped < 3_100


def test_purged_token_leaves_coverage_gap_until_next_same_day_token(make_sources):
    ledger = [
        {"state_code": "old", "entered_dt": NOW - RETENTION},
        {"state_code": "new"},
    ]
    calls = make_calls(
        *((NOW + n * SECOND, "fetch") for n in range(6)),
        (NOW, "fulfil", "old", "made-up"),
        (NOW + 2 * SECOND, "fulfil"),
        (NOW + 4 * SECOND, "fulfil", "new", "made-up"),
        *(
            (NOW + TOKEN_TTL * num_ttls + n * SECOND, "fetch")
            for n in range(6)
            for num_ttls in (0, 1)
        ),
    )
    answers_df = run_replay(make_sources(grant_ledger=ledger, ledger_calls=calls))
    assert to_multiset(answers_df) == to_multiset(
        reference_apply_calls(ledger, calls, purging=True)[0]
    )


def test_last_fulfil_call_purges_at_exact_retention_cutoff(make_sources):
    microsecond = timedelta(microseconds=1)
    purge_time = NOW + RETENTION
    entry_times = {"gone": NOW - microsecond, "kept": NOW}
    ledger = [
        {"state_code": f"stored {name}", "entered_dt": ts}
        for name, ts in entry_times.items()
    ]
    ledger += [{"state_code": "undated", "access_token": "made-up", "expire_dt": NOW}]
    calls = make_calls(
        *(
            (ts, call_type, name)
            for name, ts in entry_times.items()
            for call_type in ("fetch", "register")
        ),
        (purge_time, "fulfil"),
        *(
            (purge_time, "check", prefix + name)
            for name in entry_times
            for prefix in ("", "stored ")
        ),
    )
    answers_df = run_replay(make_sources(grant_ledger=ledger, ledger_calls=calls * 2))
    assert to_multiset(answers_df) == to_multiset(
        reference_apply_calls(ledger, calls, purging=True)[0]
    )


def test_replay_handles_empty_log_no_fulfil_calls_and_null_fields(make_sources):
    ledger = [{"state_code": "a", "entered_dt": NOW - 90 * DAY}, {}]
    assert run_replay(make_sources(grant_ledger=ledger)).isEmpty()
    calls = make_calls(
        (None, "register", "b"),
        (None, "fetch"),
        *((NOW, "check", state) for state in ("a", "b", None)),
        (NOW, None),
    )
    answers_df = run_replay(make_sources(grant_ledger=ledger, ledger_calls=calls))
    expected = [(2, "Valid"), (3, "Valid"), (4, "Invalid"), (5, "Error")]
    assert to_multiset(answers_df, "call_id", "answer") == to_multiset(expected)


def test_register_requests_is_idempotent_and_counts_calls_missing_state(
    make_sources, table
):
    calls = make_calls(*((NOW, "register", state) for state in ("a", "a", "", None)))
    sources = make_sources(grant_ledger=[{"state_code": "a"}], ledger_calls=calls * 2)
    table.replace(sources.table("grant_ledger"))
    for _ in range(2):
        assert (
            upkeep.register_requests(table, sources.raw("ledger_calls"), "monday") == 2
        )
    assert to_multiset(table.read(), "entered_dt") == to_multiset(
        [(None,), (NOW,), (NOW,)]
    )


def test_first_grant_is_applied_only_to_states_with_one_pending_row(make_sources):
    ledger = [
        {"state_code": state, "entered_dt": NOW} for state in ("one", "two", "two")
    ]
    ledger += [
        {"state_code": "one", "entered_dt": NOW - RETENTION - SECOND},
        {"state_code": "done", "access_token": "made-up-0"},
    ]
    states = ("one", "two", "done", "unknown")
    tokens = ("", "made-up-1", "made-up-2")
    calls = make_calls(*((NOW, "fulfil", *grant) for grant in product(states, tokens)))
    sources = make_sources(grant_ledger=ledger, ledger_calls=calls)
    result_df = upkeep.fulfil_grants(
        sources.table("grant_ledger"), sources.raw("ledger_calls")
    )
    assert NOW + TOKEN_TTL == datetime(2025, 10, 1, 23, 45, 36)
    assert to_multiset(
        result_df, "state_code", "access_token", "expire_dt"
    ) == to_multiset(
        [("one", "made-up-1", NOW + TOKEN_TTL), ("done", "made-up-0", None)]
        + [("two", None, None)] * 2
    )


def test_purge_and_expiry_boundaries(make_sources):
    entry_times = {
        "kept": NOW - RETENTION,
        "purged": NOW - RETENTION - SECOND,
        "undated": None,
    }
    rows = [
        {
            "state_code": state,
            "entered_dt": entered_dt,
            "access_token": "made-up",
            "expire_dt": NOW,
        }
        for state, entered_dt in entry_times.items()
    ]
    ledger_df = make_sources(grant_ledger=rows).table("grant_ledger")
    assert to_multiset(
        upkeep.purge_ledger(ledger_df, NOW), "state_code"
    ) == to_multiset([("kept",), ("undated",)])
    assert to_multiset(upkeep.get_active_token(ledger_df, NOW)) == to_multiset(
        [(0, "NoActive")]
    )
    assert to_multiset(upkeep.get_active_token(ledger_df, NOW - SECOND)) == to_multiset(
        [(3, "made-up")]
    )


def test_daily_run_matches_python_reference(spark):
    data_path = get_sample_data_path("sf0.001")
    ledger = read_records(data_path, "grant_ledger")
    calls = {
        call["call_id"]: call for call in read_records(data_path, "ledger_calls")
    }.values()
    calls = sorted(calls, key=lambda call: (call["called_at"], call["call_id"]))

    def get_pending_rows(call):
        state_rows = [
            row for row in ledger if call["state_code"] == row["state_code"] != ""
        ]
        return [row for row in state_rows if not row["access_token"]]

    summary = queries.ledger_daily_run(spark, data_path).orderBy("batch_day").collect()
    assert [row.batch_day for row in summary] == sorted(
        {c["called_at"].date() for c in calls}
    )
    for day, *counts, token in summary:
        register_calls, check_calls, fulfil_calls = (
            [
                call
                for call in calls
                if (call["called_at"].date(), call["call_type"]) == (day, call_type)
            ]
            for call_type in ("register", "check", "fulfil")
        )
        new_rows = [
            dict(
                state_code=call["state_code"],
                entered_dt=call["called_at"],
                access_token=None,
            )
            for call in register_calls
            if call["state_code"]
        ]
        ledger += new_rows
        num_valid = sum(len(get_pending_rows(call)) == 1 for call in check_calls)
        num_before_purge = len(ledger)
        num_granted = 0
        cutoff = (
            fulfil_calls[-1]["called_at"] - RETENTION if fulfil_calls else datetime.min
        )
        ledger = [row for row in ledger if (row["entered_dt"] or cutoff) >= cutoff]
        for call in fulfil_calls:
            if (
                call["access_token"]
                and len(pending_rows := get_pending_rows(call)) == 1
            ):
                expiry = call["called_at"] + TOKEN_TTL
                num_granted = num_granted + 1
                pending_rows[0].update(
                    access_token=call["access_token"], expire_dt=expiry
                )
        day_end = datetime(day.year, day.month, day.day) + DAY
        token_rows = [row for row in ledger if row["access_token"] and row["expire_dt"]]
        active_tokens = [
            row["access_token"] for row in token_rows if row["expire_dt"] > day_end
        ]
        num_invalid = len(check_calls) - num_valid
        num_purged = num_before_purge - len(ledger)
        assert counts == [
            len(new_rows),
            num_valid,
            num_invalid,
            num_purged,
            num_granted,
            len(ledger),
            len(active_tokens),
        ]
        assert token in (active_tokens or ["NoActive"])
