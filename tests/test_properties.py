"""Property tests for invariants that must hold for any input."""

import random
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterfeed.operators.lookups import resolve_lookups, resolve_lookups_via
from rosterfeed.operators.versions import top_n_per_key
from rosterfeed.plans.defaults import AS_OF, TERM, month_start_before, next_term
from rosterfeed.plans.deltas import write_delta
from rosterfeed.plans.ledger.upkeep import purge_ledger
from rosterfeed.plans.students.roster import student_roster
from rosterfeed.plans.students.sql import STUDENT_ROSTER
from rosterfeed.plans.workforce.roster import workforce_roster
from rosterfeed.plans.workforce.sql import WORKFORCE_ROSTER
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, to_multiset, make_df

HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)
PAIRS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 3), st.none() | st.sampled_from("ab ")), max_size=12
)


@HYPOTHESIS_SETTINGS
@given(PAIRS_STRATEGY, st.integers(1, 5))
def test_top_n_per_key_keeps_one_row_regardless_of_partitioning(
    spark, pairs, num_partitions
):
    df = make_df(spark, "k int, v string", pairs).repartition(num_partitions)
    max_value_by_key = dict(sorted(pairs, key=lambda pair: pair[1] or ""))
    assert to_multiset(top_n_per_key(df, ["k"], [F.desc("v")])) == to_multiset(
        max_value_by_key.items()
    )


@HYPOTHESIS_SETTINGS
@given(PAIRS_STRATEGY)
def test_lookup_resolves_only_with_one_distinct_candidate(spark, pairs):
    candidates_df = make_df(spark, "k int, v string", pairs).select(
        "k", F.struct("v").alias("x")
    )
    candidates_by_key = {key: {(v,) for k, v in pairs if k == key} for key, _ in pairs}
    expected = [
        (k, len(x), x.pop() if len(x) == 1 else None)
        for k, x in candidates_by_key.items()
    ]
    assert to_multiset(resolve_lookups(candidates_df, "k")) == to_multiset(expected)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 4)), max_size=10),
    PAIRS_STRATEGY,
)
def test_lookups_via_bridge_table_match_lookups_on_joined_rows(
    spark, bridge_rows, pairs
):
    bridge_df = make_df(spark, "id int, k int", bridge_rows)
    is_a = F.col("v").eqNullSafe("a")
    candidates_df = make_df(spark, "k int, v string", pairs).select(
        "k",
        F.when(is_a, F.struct("v")).alias("x"),
        F.when(~is_a, F.struct("v")).alias("y"),
    )
    joined_df = bridge_df.join(candidates_df, "k", "left").drop("k")
    assert to_multiset(
        resolve_lookups_via(bridge_df, candidates_df, "id", "k")
    ) == to_multiset(resolve_lookups(joined_df, "id"))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.none() | st.datetimes(AS_OF - timedelta(days=60), AS_OF), max_size=8)
)
def test_purge_ledger_is_idempotent(spark, entry_times):
    purged_df = purge_ledger(
        make_df(spark, "entered_dt timestamp_ntz", [(ts,) for ts in entry_times]), AS_OF
    )
    assert to_multiset(purge_ledger(purged_df, AS_OF)) == to_multiset(purged_df)


def test_write_delta_records_added_and_removed_rows(spark, table):
    old_rows = {(1, "a"), (2, None), (2, "b"), (3, "c")}
    new_rows = {(2, None), (3, "c"), (4, "d")}
    write_delta(
        *(make_df(spark, "k int, v string", rows) for rows in (old_rows, new_rows)),
        "k",
        table
    )
    added, removed = (
        set(to_multiset(table.read().filter(F.col("action") == action), "k", "v"))
        for action in ("added", "removed")
    )
    assert (added, removed) == (new_rows - old_rows, old_rows - new_rows)


def test_rosters_ignore_input_order_and_duplicates(make_sources, odd_folder):
    tables = generate_edge_case_tables(seed=0)
    for table_name, rows in tables.items():
        if table_name not in ("persons", "code_values"):
            rows *= 2
        random.Random(7).shuffle(rows)
    sources = make_sources(**tables)
    assert_matches_sql(
        workforce_roster(sources, AS_OF, TERM), odd_folder, WORKFORCE_ROSTER
    )
    assert_matches_sql(student_roster(sources, TERM), odd_folder, STUDENT_ROSTER)


def test_terms_and_months_roll_over_at_year_boundary():
    assert [next_term(term) for term in ("202510", "202530")] == ["202520", "202610"]
    assert month_start_before(datetime(2025, 1, 31, 12)) == datetime(2024, 12, 1)
