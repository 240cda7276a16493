"""Look up hash keys, one per word or byte of a corpus, in an index built from the same corpus.

There are too many keys to use one Spark row per key. Each shard deduplicates its keys and sends one
packed row per bucket, so frequent keys carry no extra weight within a shard. Buckets respond only
for keys that occur more than once, and identify each key by its index in the shard's sorted keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.llm.arrays import (
    to_binary_array,
    find_runs,
    columns,
    from_binary_array,
    concat_ranges,
)
from rosterfeed.llm.runtime import required_group_count, stage
from rosterfeed.llm.shards import OFFSET_BITS
from rosterfeed.operators.joins import union_all

KEYS_PER_BUCKET = 500_000
# Sentinel offset for a key that is looked up without being added to the index.
NOT_INDEXED = np.iinfo(np.uint32).max
# Sentinel first position for a key that is unique or missing from the index.
NO_POSITION = np.iinfo(np.int64).max

_HALF_KEY_BITS = np.uint64(32)
_REQUEST_SCHEMA = (
    "bucket long, shard long, slot long, keys binary, offsets binary, counts binary"
)
_RESPONSE_SCHEMA = "shard long, slots binary, firsts binary, counts binary"


def look_up_keys(
    shards: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    expected_keys: int,
    passes: int = 1,
    count_type: type = np.uint32,
    key_type: type = np.uint64,
) -> DataFrame:
    """Return lookup responses keyed by `shard`, to be read with `decode_responses`.

    `extract_keys` returns a shard's keys and their offsets. Each of the `passes` recomputes the
    keys and processes one key range, so only that fraction of the shuffle is on disk at a time.
    Counts saturate at the maximum value of `count_type`.

    Keys are bucketed by their high 32 bits and sent as `key_type`. Keys that collide within a
    bucket after narrowing get the same response: the earliest position and the total count.
    """
    num_buckets = required_group_count(expected_keys, KEYS_PER_BUCKET)

    def look_up_range(lower_bound: int, upper_bound: int) -> DataFrame:
        """Look up keys whose high bits are in this range. Slots are relative to the range start."""

        def generate_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index, shard in enumerate(batch["shard"].to_pylist()):
                    keys, offsets = extract_keys(batch.slice(row_index, 1))
                    high_bits = keys >> _HALF_KEY_BITS
                    in_range = (lower_bound <= high_bits) & (high_bits < upper_bound)
                    yield _build_requests(
                        shard,
                        keys[in_range],
                        offsets[in_range],
                        num_buckets,
                        count_type,
                        key_type,
                    )

        requests = shards.mapInArrow(generate_requests, _REQUEST_SCHEMA).groupBy(
            "bucket"
        )
        responses = requests.applyInArrow(
            lambda group: _build_responses(group, count_type, key_type),
            _RESPONSE_SCHEMA,
        )
        return stage(responses).withColumn("floor", F.lit(lower_bound).cast("long"))

    bounds = [(pass_index << 32) // passes for pass_index in range(passes + 1)]
    return union_all(starmap(look_up_range, pairwise(bounds)))


def decode_responses(
    responses: pa.Table, keys: np.ndarray, count_type: type = np.uint32
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first indexed position and the occurrence count of each key a shard sent."""
    distinct_keys, key_slots = np.unique(keys, return_inverse=True)
    first_positions = np.full(len(distinct_keys), NO_POSITION)
    counts = np.zeros(len(distinct_keys), count_type)
    range_starts = np.searchsorted(
        distinct_keys, responses["floor"].to_numpy().astype(np.uint64) << _HALF_KEY_BITS
    )
    slots = from_binary_array(responses["slots"], np.uint32)
    sizes = pc.binary_length(responses["slots"]).to_numpy() // slots.itemsize
    slots = slots + np.repeat(range_starts, sizes)
    first_positions[slots] = from_binary_array(responses["firsts"], np.int64)
    counts[slots] = from_binary_array(responses["counts"], count_type)
    return first_positions[key_slots], counts[key_slots]


def _build_requests(
    shard: int,
    keys: np.ndarray,
    offsets: np.ndarray,
    num_buckets: int,
    count_type: type,
    key_type: type,
) -> pa.RecordBatch:
    order = np.argsort(keys)
    run_starts, counts = find_runs(keys[order])
    distinct_keys = keys[order[run_starts]]
    first_offsets = np.minimum.reduceat(offsets.astype(np.uint32)[order], run_starts)
    bucket_ids = (
        ((distinct_keys >> _HALF_KEY_BITS) * np.uint64(num_buckets)) >> _HALF_KEY_BITS
    ).astype(np.int64)
    bucket_starts, _ = find_runs(bucket_ids)
    return pa.record_batch(
        {
            "bucket": bucket_ids[bucket_starts],
            "shard": np.full(len(bucket_starts), shard),
            "slot": bucket_starts,
            "keys": to_binary_array(
                distinct_keys.astype(key_type, copy=False), bucket_starts
            ),
            "offsets": to_binary_array(first_offsets, bucket_starts),
            "counts": to_binary_array(_clip_counts(counts, count_type), bucket_starts),
        }
    )


def _build_responses(requests: pa.Table, count_type: type, key_type: type) -> pa.Table:
    keys = from_binary_array(requests["keys"], key_type)
    offsets = from_binary_array(requests["offsets"], np.uint32)
    request_shards, first_slots = columns(requests, "shard", "slot")
    sizes = pc.binary_length(requests["keys"]).to_numpy() // keys.itemsize
    shards = np.repeat(request_shards, sizes)
    positions = np.where(
        offsets == NOT_INDEXED, NO_POSITION, (shards << OFFSET_BITS) + offsets
    )

    order = np.argsort(keys)
    run_starts, run_lengths = find_runs(keys[order])
    first_positions = np.minimum.reduceat(positions[order], run_starts)
    partial_counts = from_binary_array(requests["counts"], count_type)
    counts = np.add.reduceat(partial_counts[order], run_starts, dtype=np.int64)
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.repeat(np.arange(len(run_starts)), run_lengths)

    has_response = ((counts > 1) & (first_positions != NO_POSITION))[group_ids]
    shards = shards[has_response]
    group_ids = group_ids[has_response]
    shard_starts, _ = find_runs(shards)
    return pa.table(
        {
            "shard": shards[shard_starts],
            "slots": to_binary_array(
                concat_ranges(first_slots, sizes)[has_response].astype(np.uint32),
                shard_starts,
            ),
            "firsts": to_binary_array(first_positions[group_ids], shard_starts),
            "counts": to_binary_array(
                _clip_counts(counts[group_ids], count_type), shard_starts
            ),
        }
    )


def _clip_counts(counts: np.ndarray, count_type: type) -> np.ndarray:
    return counts.clip(max=np.iinfo(count_type).max).astype(count_type)
