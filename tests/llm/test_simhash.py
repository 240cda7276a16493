"""Tests for SimHash near-duplicate detection on synthetic texts and fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterfeed.llm.simhash import (
    Trie,
    drop_near_duplicates,
    compute_simhash,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm import by_hand
from tests.llm.samples import DOCUMENTS_SCHEMA, make_documents_df, generate_text
from tests.support import to_multiset, get_final_plan, make_df, settings


def generate_clustered_keys(seed, count):
    rng = random.Random(seed)
    keys = [0, (1 << 64) - 1]
    while len(keys) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5, 30]))
        )
        keys.append(rng.choice(keys) ^ flip_mask)
    return sorted(set(keys[:count]))


def find_pairs_within_hamming_distance(keys, max_distance):
    return [
        (a, b)
        for a, b in combinations(keys, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text", ["", " \t\x0b", "One", "É\xa0a\x1cb", "a b c d", "a A a\nb c" * 9]
)
def test_fingerprint_matches_reference(text):
    assert compute_simhash(text.encode(), 4) % 2**64 == by_hand.simhash(text)


@pytest.mark.parametrize("count", [1, 2, 400])
@pytest.mark.parametrize("budget", [0, 4, 9])
def test_trie_join_finds_each_pair_within_distance_once(count, budget):
    keys = generate_clustered_keys(budget, count)
    pairs = np.hstack(list(Trie(np.array(keys, np.uint64)).close_pairs(budget)))
    assert sorted(
        (keys[min(pair)], keys[max(pair)]) for pair in pairs.T
    ) == find_pairs_within_hamming_distance(keys, budget)


def test_splitting_skewed_buckets_preserves_connected_components(spark):
    keys = [key - (1 << 63) for key in generate_clustered_keys(1, 300)]
    edges_df = build_fingerprint_edges(
        make_df(spark, "fingerprint long", zip(keys)), 4, lane_rows=25
    )
    assert by_hand.connected_components(
        keys, edges_df.collect()
    ) == by_hand.connected_components(keys, find_pairs_within_hamming_distance(keys, 4))


def test_groups_match_all_pairs_comparison(spark):
    rng = random.Random(3)
    texts = [None, "", "short", "SHORT", generate_text(rng, 60_000)]
    for _ in range(5):
        words = generate_text(rng, 500).split()
        for _ in range(6):
            words[rng.randrange(500)] = "changed"
            texts.append(" ".join(words))
    fingerprints = [by_hand.simhash(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if find_pairs_within_hamming_distance([fingerprints[a], fingerprints[b]], 4)
    ]
    components = by_hand.connected_components(ids, edges)
    assert len(set(components.values())) < len(set(fingerprints))
    expected = [(n, f"{fingerprints[n]:016x}", components[n]) for n in ids]
    assert to_multiset(
        find_near_duplicate_groups(make_documents_df(spark, texts))
    ) == to_multiset(expected)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a"),
        (5, "a"),
        (5, "a"),
        (5, "b"),
        (7, "b"),
        (None, "c"),
        (8, None),
        (9, ""),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"fingerprint": F.lit(1), "row": F.lit(2)}
    )
    expected_groups = [
        (None, 5),
        (5, 5),
        (5, 5),
        (5, 5),
        (7, 5),
        (None, None),
        (8, 8),
        (9, 8),
    ]
    assert to_multiset(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == to_multiset(expected_groups)
    expected_rows = [(5, "a"), (5, "b"), (None, "c"), (8, None)]
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        (*row, 1, 2) for row in expected_rows
    )


def test_drop_near_duplicates_shuffles_documents_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(
            drop_near_duplicates(make_documents_df(spark, ["a", "a", "b"]))
        )
    num_join_sides = 2
    assert plan.count("Exchange hashpartitioning(row#") == num_join_sides
    assert "hashpartitioning(cast" not in plan
