"""Test the generic operators against expected results computed in plain Python."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rosterfeed.operators import graph
from rosterfeed.operators import placement as placing
from rosterfeed.operators.changes import merge_snapshot
from rosterfeed.operators.frequent import frequent_values
from rosterfeed.operators.intervals import (
    interval_steps,
    segment_by_depth,
    with_validity,
)
from rosterfeed.operators.joins import join_fanout, join_splittable, priority_union
from rosterfeed.operators.learning import area_under_roc, fit_probability_model
from rosterfeed.operators.similarity import LONG_TEXT_THRESHOLD, find_similar_text_pairs
from rosterfeed.operators.timeline import (
    Timeline,
    as_of_join,
    running_max,
    latest,
    total,
)
from tests.support import to_multiset, edit_distance, make_df, settings

TIMELINE = Timeline(["k"], "t", sliced=True)


def day(offset):
    return None if offset is None else datetime(1969, 12, 20) + timedelta(days=offset)


def test_keep_max_rows_keeps_ties_and_ignores_nulls(spark, placement):
    rows = [
        (1, 2, "a"),
        (1, 2, "b"),
        (1, 1, "c"),
        (1, None, "d"),
        (2, None, "e"),
        (None, 5, "f"),
    ]
    df = make_df(spark, "k int, v int, x string", rows)
    assert to_multiset(placement.keep_max_rows(df, ["k"], "v")) == to_multiset(rows[:2])


def test_keep_max_rows_computes_max_from_eligible_rows_only(spark, placement):
    rows = [(1, 2, True), (1, 2, False), (1, 3, False), (1, 4, None), (2, 1, False)]
    df = make_df(spark, "k int, v int, ok boolean", rows)
    assert to_multiset(
        placement.keep_max_rows(df, ["k"], "v", F.col("ok"))
    ) == to_multiset(rows[:2])


def test_distinct_and_aggregate_treat_nulls_as_equal(spark, placement):
    rows = [("a", 1), ("b", 1), (None, 1), ("a", None), (None, None), (None, 2)]
    distinct_df = placement.distinct(make_df(spark, "x string, k int", rows * 2), ["k"])
    assert to_multiset(distinct_df) == to_multiset(rows)
    aggregated_df = placement.aggregate(
        distinct_df, ["k"], rows=F.count("*"), last=F.max("x")
    )
    assert to_multiset(aggregated_df) == to_multiset(
        [(1, 3, "b"), (None, 2, "a"), (2, 1, None)]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [join_splittable, join_fanout])
def test_skew_joins_match_standard_join(spark, join, how):
    left_df = make_df(spark, "k int, a int", [(1, 1), (1, 1), (2, 2), (None, 3)])
    right_df = make_df(
        spark, "k int, b int", [(1, n % 40) for n in range(50)] + [(None, 0), (3, None)]
    )
    assert to_multiset(join(left_df, right_df, ["k"], how)) == to_multiset(
        left_df.join(right_df, "k", how)
    )


def test_placement_strategy_depends_on_rows_per_key(spark, monkeypatch):
    df = make_df(spark, "k int", [(1,)] * 9 + [(2,)] * 9 + [(3,), (None,)])

    def get_keys_by_strategy():
        strategies = placing.choose_strategies(df, "k")
        return {
            strategy: {row.k for row in df.filter(key_filter).collect()}
            for key_filter, strategy in strategies
        }

    assert get_keys_by_strategy() == {placing.TOGETHER: {1, 2, 3, None}}
    with settings(spark, {placing.HOT_KEY_SETTING: 5}):
        assert get_keys_by_strategy() == {
            placing.TOGETHER: {3},
            placing.SPREAD: {1, 2, None},
        }
        monkeypatch.setattr(placing, "MAX_LISTED_HOT_KEYS", 1)
        assert get_keys_by_strategy() == {placing.SPREAD: {1, 2, 3, None}}


def test_priority_union_never_matches_null_keys(spark):
    primary_df = make_df(spark, "k string, n int", [("a", 1), (None, 2)])
    fallback_df = make_df(
        spark, "k string, n int", [("a", 3), ("b", 4), ("b", 5), (None, 6)]
    )
    assert to_multiset(
        priority_union(primary_df, fallback_df, "k"), "n"
    ) == to_multiset([(1,), (2,), (4,), (5,), (6,)])


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_aggregates_match_python_reference(
    spark, placement, backwards, inclusive
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([1, 2, None]),
            day(rng.randrange(30)),
            tiebreaker,
            rng.choice([None, 3, -5]),
        )
        for tiebreaker in range(200)
    ]
    timeline = placement.timeline(Timeline(["k"], "t", ["tie"], True, backwards))
    scan = timeline.through if inclusive else timeline.before
    value_col = F.col("v")
    df = make_df(spark, "k int, t timestamp_ntz, tie int, v int", rows)

    sorted_rows = sorted(rows, key=lambda row: row[1], reverse=backwards)
    expected = []
    for i, row in enumerate(sorted_rows):
        window_values = [
            r[3]
            for r in sorted_rows[: i + inclusive]
            if r[0] == row[0] and r[3] is not None
        ]
        expected.append(
            (
                *row,
                *(
                    (sum(window_values), max(window_values), window_values[-1])
                    if window_values
                    else [None] * 3
                ),
            )
        )
    assert to_multiset(
        scan(df, a=total(value_col), b=running_max(value_col), c=latest(value_col))
    ) == to_multiset(expected)


def test_as_of_join_supports_both_directions(spark, placement):
    probes_df = make_df(
        spark, "k int, t timestamp_ntz", [(1, day(n)) for n in (0, 5, 9, 30)]
    )
    versions_df = make_df(
        spark,
        "k int, t timestamp_ntz, v string",
        [(1, day(5), "a"), (1, day(20), None)],
    )
    base_timeline = placement.timeline(TIMELINE)

    def get_matched_values(timeline):
        return [
            row.v
            for row in as_of_join(probes_df, versions_df, timeline)
            .orderBy("t")
            .collect()
        ]

    assert get_matched_values(base_timeline) == [None, "a", "a", None]
    assert get_matched_values(base_timeline.reversed()) == ["a", "a", None, None]


def test_tied_versions_share_validity_interval(spark, placement):
    df = make_df(
        spark, "k int, t timestamp_ntz", [(1, day(n)) for n in (0, 0, 9, 20, 20)]
    )
    expected = [(0, 1, 9), (0, 1, 9), (9, 2, 20), (20, 3, None), (20, 3, None)]
    assert to_multiset(with_validity(df, placement.timeline(TIMELINE))) == to_multiset(
        (1, day(start), version, day(end)) for start, version, end in expected
    )


def test_adjacent_intervals_merge_into_one_segment(spark, placement):
    intervals = [(0, 4), (4, 9), (5, 6), (5, 6), (12, None)]
    intervals_df = make_df(
        spark,
        "k int, a timestamp_ntz, b timestamp_ntz",
        [(1, day(a), day(b)) for a, b in intervals],
    )
    timeline = placement.timeline(TIMELINE)
    segments_df = segment_by_depth(
        interval_steps(intervals_df, timeline, "a", "b"),
        timeline,
        lambda depth: depth > 0,
    )
    assert to_multiset(
        segments_df, "stretch_start", "stretch_end", "label", "peak"
    ) == to_multiset(
        [
            (day(0), day(9), True, 3),
            (day(9), day(12), False, 0),
            (day(12), None, True, 1),
        ]
    )


def test_merge_snapshot_adds_history_row_for_reappearing_entry(spark):
    history_df = None
    for run_index, entries in enumerate([["a", None], [None], ["a", None, None]]):
        snapshot_df = make_df(spark, "entry string", [(entry,) for entry in entries])
        history_df = merge_snapshot(history_df, snapshot_df, day(run_index))
    assert to_multiset(history_df) == to_multiset(
        [("a", day(0), day(1)), ("a", day(2), None), (None, day(0), None)]
    )


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((50, n) for n in range(10, 40)),
        (1, 2),
        (2, 3),
        (3, 1),
    ]
    components_df = graph.connected_components(
        make_df(spark, "a long, b long", [*edges, (7, 7)]), "a", "b"
    )
    expected = {100: range(101, 200), 10: [*range(11, 40), 50], 1: [2, 3]}
    assert to_multiset(components_df) == to_multiset(
        (node, component_id)
        for component_id, nodes in expected.items()
        for node in nodes
    )


PARENTS = {n: n + 1 for n in range(21)} | {
    30: 31,
    31: 32,
    32: 30,
    33: 30,
    34: 33,
    40: None,
    41: 40,
}


def get_ancestors(node):
    """Return a node's ancestors and whether the path reaches a root rather than a cycle."""
    ancestors = []
    while (node := PARENTS.get(node)) is not None and node not in ancestors:
        ancestors.append(node)
    return ancestors, node is None


def test_find_roots_handles_long_chains_and_cycles(spark):
    expected = []
    for node, parent in PARENTS.items():
        ancestors, has_root = get_ancestors(node)
        expected.append(
            (
                node,
                parent,
                *(([node, *ancestors][-1], len(ancestors)) if has_root else [None] * 2),
            )
        )
    nodes_df = make_df(spark, "n long, p long", PARENTS.items())
    assert to_multiset(graph.find_roots(nodes_df, "n", "p")) == to_multiset(expected)


def test_find_ancestors_returns_each_ancestor_once(spark):
    nodes_df = make_df(spark, "n long, p long", [*PARENTS.items(), (50, 50)])
    expected = [
        (node, ancestor)
        for node in PARENTS
        for ancestor in get_ancestors(node)[0]
        if ancestor != node
    ]
    assert to_multiset(graph.find_ancestors(nodes_df, "n", "p")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("edits", [1, 2])
def test_similar_text_pairs_match_brute_force_across_lengths(spark, edits):
    rng = random.Random(3)
    alphabet = "abcé𝒳"
    texts = set()
    for length in [
        1,
        2,
        3,
        6,
        *range(LONG_TEXT_THRESHOLD - 2, LONG_TEXT_THRESHOLD + 5),
        90,
    ]:
        base_chars = rng.choices(alphabet, k=length)
        for _ in range(12):
            chars = list(base_chars)
            for _ in range(rng.randrange(3)):
                start = rng.randrange(len(chars) + 1)
                chars[start : start + rng.randrange(2)] = rng.choice(["", *alphabet])
            texts.add("".join(chars))
    df = make_df(
        spark, "block int, text string", [(2, "a"), *((1, text) for text in texts)]
    )
    distances = (
        (1, a, b, edit_distance(a, b)) for a, b in combinations(sorted(texts), 2)
    )
    expected = to_multiset(pair for pair in distances if pair[3] <= edits)
    assert (
        to_multiset(find_similar_text_pairs(df, ["block"], "text", edits)) == expected
    )


def test_frequent_values_are_exact_at_the_threshold(spark):
    values = ["hot"] * 700 + ["edge"] * 7 + ["below"] * 6 + [str(n) for n in range(687)]
    df = make_df(
        spark, "g int, v string", [(1, value) for value in values] + [(2, "only")]
    )
    expected = [(1, v, n, len(values)) for v, n in Counter(values).items() if n >= 7]
    assert to_multiset(frequent_values(df, "g", "v", 0.005)) == to_multiset(
        [*expected, (2, "only", 1, 1)]
    )


def test_predicted_probabilities_match_observed_rates_regardless_of_partitioning(spark):
    rows = [("a", n < 90) for n in range(100)] + [("b", n < 20) for n in range(100)]
    df = make_df(spark, "kind string, y boolean", rows)
    scored_df = df.withColumn("p", fit_probability_model(df, ["kind"], "y"))
    rescored_df = df.withColumn(
        "p", fit_probability_model(df.repartition(7), ["kind"], "y")
    )
    probabilities = dict(scored_df.select("kind", "p").collect())
    assert probabilities == dict(rescored_df.select("kind", "p").collect())
    assert probabilities == pytest.approx({"a": 0.9, "b": 0.2}, abs=0.03)
    pairs = [
        (a, b) for a, label_a in rows if label_a for b, label_b in rows if not label_b
    ]
    u_statistic = sum(
        (probabilities[a] > probabilities[b]) + (a == b) / 2 for a, b in pairs
    )
    assert area_under_roc(scored_df, "p", "y") == pytest.approx(
        u_statistic / len(pairs)
    )


def test_single_class_gives_constant_probability_and_undefined_auc(spark):
    df = make_df(spark, "kind string, y boolean", [("a", True), ("b", True)])
    scored_df = df.withColumn("p", fit_probability_model(df, ["kind"], "y"))
    assert to_multiset(scored_df, "p") == to_multiset([(0.75,), (0.75,)])
    assert area_under_roc(scored_df, "p", "y") is None
