"""Tests for key lookups, checked against an in-memory count of all keys."""

import numpy as np
import pyarrow.compute as pc
import pytest

from rosterfeed.llm.key_index import (
    KEYS_PER_BUCKET,
    NO_POSITION,
    look_up_keys,
    decode_responses,
)
from rosterfeed.llm.runtime import ship_library
from rosterfeed.llm.shards import OFFSET_BITS


@pytest.mark.parametrize(
    ("passes", "count_type"), [(1, np.uint32), (2, np.uint8), (3, np.uint8)]
)
def test_returns_first_position_and_count_for_duplicate_keys(spark, passes, count_type):
    rng = np.random.default_rng(passes)
    key_pool = rng.integers(0, 1 << 64, 300, dtype=np.uint64)
    boundary_keys = np.array([0, (1 << 63) - 1, 1 << 63, (1 << 64) - 1] * 2, np.uint64)
    count_overflow_keys = np.full(256, 7, np.uint64)
    keys_by_shard = [
        *rng.choice(key_pool, (3, 150)),
        boundary_keys,
        count_overflow_keys,
        key_pool[:0],
    ]

    def get_shard_keys(row):
        shard_keys = keys_by_shard[row["shard"][0].as_py()]
        return shard_keys, np.arange(len(shard_keys))

    positions_by_key = {}
    for shard, shard_keys in enumerate(keys_by_shard):
        for offset, key in enumerate(shard_keys.tolist()):
            positions_by_key.setdefault(key, []).append((shard << OFFSET_BITS) + offset)
    expected = {
        key: (
            (positions[0], min(len(positions), np.iinfo(count_type).max))
            if len(positions) > 1
            else (NO_POSITION, 0)
        )
        for key, positions in positions_by_key.items()
    }

    ship_library(spark)
    shards_df = spark.range(len(keys_by_shard)).toDF("shard")
    responses = look_up_keys(
        shards_df, get_shard_keys, 5 * KEYS_PER_BUCKET, passes, count_type
    ).toArrow()
    for shard, shard_keys in enumerate(keys_by_shard):
        first_positions, counts = decode_responses(
            responses.filter(pc.field("shard") == shard), shard_keys, count_type
        )
        assert list(zip(first_positions, counts)) == [
            expected[key] for key in shard_keys.tolist()
        ]


def test_truncated_keys_collide_only_within_a_bucket(spark):
    keys = np.array([5, (1 << 32) + 5, (1 << 63) + 5, 6], np.uint64)
    ship_library(spark)
    shards_df = spark.range(1).toDF("shard")
    request = (keys, np.arange(len(keys)))
    responses = look_up_keys(
        shards_df, lambda _: request, 2 * KEYS_PER_BUCKET, key_type=np.uint32
    ).toArrow()
    assert list(zip(*decode_responses(responses, keys))) == [
        (0, 2),
        (0, 2),
        (NO_POSITION, 0),
        (NO_POSITION, 0),
    ]
