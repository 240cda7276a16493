"""Tests for nearest neighbour search, checked against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from rosterfeed.llm import neighbours, queries
from rosterfeed.llm.neighbours import build_index, search
from tests.llm.by_hand import find_nearest_neighbours
from tests.support import to_multiset, make_df, read_records, get_sample_data_path

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def generate_random_vectors(count, dimensions):
    rng = random.Random(count)
    return [
        (n, [rng.gauss(0, 1 + n % 3) for _ in range(dimensions)]) for n in range(count)
    ]


@pytest.mark.parametrize("k", [1, 7, 500])
def test_factor_one_is_exact_with_ties_and_invalid_vectors(spark, k):
    duplicates = [(n, [3.1, 2.7, -4.3]) for n in range(300, 400)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [float("nan")] * 3,
        [float("inf"), 0.0, 0.0],
    ]
    rows = [
        *generate_random_vectors(300, 3),
        *duplicates,
        *enumerate(invalid_vectors, 400),
        (None, [9.0] * 3),
    ]
    rows += [(410, [1.0, 2.0]), (411, [-1.0, -1.0])]
    query_rows = rows[:400:20] + rows[400:]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows + rows[:5]).withColumn(
        "score", F.lit("own")
    )
    index = build_index(vectors_df, shard_rows=150, leaf_rows=4)
    neighbours_df = search(
        index, make_df(spark, VECTORS_SCHEMA, query_rows), k, block_rows=15
    )
    assert to_multiset(neighbours_df) == to_multiset(
        find_nearest_neighbours(rows, query_rows, k)
    )


def test_larger_factor_visits_fewer_vectors(spark, monkeypatch):
    nodes = build_index(
        make_df(spark, VECTORS_SCHEMA, generate_random_vectors(4_000, 4)), leaf_rows=16
    ).nodes.toArrow()
    original_offer = neighbours._TreeSearch._offer
    visit_counts = {}

    def counting_offer(self, query_indices, start, end):
        visit_counts[self.relaxation] = visit_counts.get(self.relaxation, 0) + len(
            query_indices
        ) * (end - start)
        original_offer(self, query_indices, start, end)

    monkeypatch.setattr(neighbours._TreeSearch, "_offer", counting_offer)
    for factor in (1, 3):
        neighbours._TreeSearch(nodes, nodes[:50], 5, factor, 16).run()
    assert visit_counts[3] < visit_counts[1] < 50 * 4_000


def test_recall_on_sample_data(spark):
    data_dir = get_sample_data_path("sf0.1")
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_records(data_dir, "embeddings")
    ]
    exact = find_nearest_neighbours(rows, [row for row in rows if row[0] % 20 == 0], 20)
    actual = to_multiset(
        queries.nearest_neighbours(spark, data_dir), "query_id", "vec_id", "score"
    )
    assert actual.total() == len(exact)
    assert (
        actual & to_multiset((hit[0], *hit[2:]) for hit in exact)
    ).total() >= 0.9 * len(exact)
