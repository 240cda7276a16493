"""Near-duplicate detection with SimHash fingerprints and a binary trie self-join.

Fingerprints within Hamming distance `k` match on at least one of `k + 1` disjoint bit blocks. For
each block, fingerprints are partitioned by the block's value and each task self-joins its subtries.
Tasks emit a spanning forest instead of all matching pairs, and the forests are then merged into
connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfeed.llm.runtime import required_group_count, stage
from rosterfeed.llm.texts import annotate_texts
from rosterfeed.operators.graph import connected_components
from rosterfeed.operators.joins import join_splittable

SEED = 42
ROWS_PER_SALT_BUCKET = 250_000
SHINGLES_PER_BATCH = 50_000
PAIRS_PER_BATCH = 1 << 16


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of a text's shingle hashes as a signed 64-bit integer."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    lane_rows: int = ROWS_PER_SALT_BUCKET,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, hex `fingerprint` and `component_id` (the smallest id in its group).

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle_words`
    forms a single shingle. Null or blank text has fingerprint zero, which is matched like any
    other. Groups are the connected components of fingerprints within Hamming distance
    `max_distance`.

    Every input row produces one output row, even if its id is null or duplicated. A group with
    only null ids has a null `component_id`. Other columns are ignored. `lane_rows`, the target
    number of rows per salt bucket, controls task size and does not affect the result.
    """
    fingerprints_df = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    components_df = stage(
        _assign_component_roots(fingerprints_df, max_distance, lane_rows)
    )
    representatives_df = join_splittable(
        components_df.drop("first"), _select_representatives(components_df), ["root"]
    ).drop("root")
    return join_splittable(fingerprints_df, representatives_df, ["fingerprint"]).select(
        F.col("row.id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per group found by `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorted last. Exact duplicates are kept once.
    """
    fingerprints_df = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    representatives_df = (
        _select_representatives(
            _assign_component_roots(fingerprints_df, max_distance, ROWS_PER_SALT_BUCKET)
        )
        .select("leader")
        .toDF("row")
    )
    # Match the other side's key type exactly so the join reuses the preceding shuffle.
    join_key = _row_key(id_column, text_column).cast(
        representatives_df.schema["row"].dataType
    )
    keyed_df = docs.select(join_key.alias("row"), F.struct("*").alias("document"))
    return (
        keyed_df.dropDuplicates(["row"])
        .join(representatives_df, "row", "left_semi")
        .select("document.*")
    )


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int, lane_rows: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Build edges (`a`, `b`) with the same connected components as all pairs within `max_distance`.

    The `fingerprint` values must be distinct. Subtries are hash-partitioned into cells. A cell with
    more than `lane_rows` fingerprints is split into salt buckets (`lanes`), and each pair of salt
    buckets is processed as a separate group, or tile.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    block_width = 64 // (max_distance + 1)
    num_cells = required_group_count(fingerprints_df.count(), max(1, lane_rows // 4))
    block_keys = [
        F.struct(
            F.lit(bit_offset).alias("turn"),
            F.pmod(
                F.xxhash64(_extract_bit_block(bit_offset, block_width)), num_cells
            ).alias("cell"),
        )
        for bit_offset in range(0, block_width * (max_distance + 1), block_width)
    ]
    cells_df = fingerprints_df.select("fingerprint", F.inline(F.array(*block_keys)))
    salt_counts_df = cells_df.groupBy("turn", "cell").agg(
        F.ceil(F.count("*") / lane_rows).alias("lanes")
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.col("lanes"))
    tiles_df = (
        join_splittable(cells_df, salt_counts_df, ["turn", "cell"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        .withColumns({"low": F.least(salt, "other"), "high": F.greatest(salt, "other")})
    )
    return tiles_df.groupBy("turn", "cell", "low", "high").applyInArrow(
        lambda tile: _find_tile_edges(tile, block_width, max_distance), "a long, b long"
    )


class Trie:
    """A path-compressed binary trie over sorted, distinct 64-bit keys.

    For `i < len(keys)`, node `i` is the leaf for key `i`. For each node, `mask` selects the leading
    bits shared by all keys in its subtree, and `prefix` is one of those keys.
    """

    def __init__(self, keys: np.ndarray):
        self.leaves = len(keys)
        self.root = self.leaves if self.leaves > 1 else 0
        self.prefix = np.concatenate([keys, keys[1:]])
        self.mask = np.full(len(self.prefix), ~np.uint64(0))
        self.children = np.zeros((2, len(self.prefix)), np.int64)

        nodes = np.array([self.root])
        first = np.array([0])
        last = np.array([self.leaves - 1])
        next_node_id = self.root + 1
        while (is_internal := first < last).any():
            nodes = nodes[is_internal]
            first = first[is_internal]
            last = last[is_internal]
            suffix_mask = keys[first] ^ keys[last]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> np.uint64(shift)
            self.prefix[nodes], self.mask[nodes] = keys[first], ~suffix_mask
            split_idx = np.searchsorted(
                keys, keys[last] & ~(suffix_mask >> np.uint64(1))
            )
            first = np.concatenate([first, split_idx])
            last = np.concatenate([split_idx - 1, last])
            child_ids = np.where(
                first < last, next_node_id + np.cumsum(first < last) - 1, first
            )
            self.children[:, nodes] = child_ids.reshape(2, -1)
            nodes = child_ids
            next_node_id = next_node_id + np.count_nonzero(first < last)

    def close_pairs(
        self, max_distance: int, prefix_bits: int = 0
    ) -> Iterator[np.ndarray]:
        """Yield batches of leaf pairs within `max_distance` that share their first `prefix_bits` bits.

        Nodes are traversed in pairs, and a pair is pruned as soon as the Hamming distance between
        its prefixes exceeds `max_distance`. Depth-first traversal keeps the frontier small.
        """
        suffix_mask = np.uint64((1 << (64 - prefix_bits)) - 1)
        stack = [np.full((2, 1), self.root)]
        while stack:
            a, b = pairs = stack.pop()
            diff_bits = (self.prefix[a] ^ self.prefix[b]) & self.mask[a] & self.mask[b]
            a, b = pairs[
                :,
                (np.bitwise_count(diff_bits) <= max_distance)
                & (diff_bits <= suffix_mask),
            ]
            a, b = pairs = np.where(self.mask[a] <= self.mask[b], [a, b], [b, a])
            is_internal = a >= self.leaves
            yield pairs[:, ~is_internal & (a != b)]

            left, right = self.children[:, a[is_internal & (a == b)]]
            is_cross_pair = is_internal & (a != b)
            child_pairs = np.hstack(
                [[left, left], [left, right], [right, right]]
                + [
                    [child, b[is_cross_pair]]
                    for child in self.children[:, a[is_cross_pair]]
                ]
            )
            batch_starts = range(0, child_pairs.shape[1], PAIRS_PER_BATCH)
            stack.extend(
                child_pairs[:, start : start + PAIRS_PER_BATCH]
                for start in batch_starts
            )


def _compute_fingerprints(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    fingerprints_df = annotate_texts(
        docs.select(_row_key(id_column, text_column), F.col(text_column).alias("text")),
        "text",
        lambda texts: [(compute_simhash(text, shingle_words),) for text in texts],
        "fingerprint long",
    )
    return stage(fingerprints_df.drop("text"))


def _assign_component_roots(
    fingerprints_df: DataFrame, max_distance: int, lane_rows: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` row key and its component's `root`."""
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min("row").alias("first"))
    )
    edges_df = build_fingerprint_edges(distinct_df, max_distance, lane_rows).distinct()
    roots_df = connected_components(edges_df, "a", "b").toDF("fingerprint", "root")
    components_df = join_splittable(distinct_df, roots_df, ["fingerprint"], "left")
    return components_df.withColumn("root", F.coalesce("root", "fingerprint"))


def _select_representatives(components_df: DataFrame) -> DataFrame:
    return components_df.groupBy("root").agg(F.min("first").alias("leader"))


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that sorts by id (nulls last) and breaks ties by text hash."""
    return F.struct(
        F.isnull(id_column).alias("nameless"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    ).alias("row")


def _extract_bit_block(bit_offset: int, block_width: int) -> Column:
    return F.shiftrightunsigned(
        F.shiftleft("fingerprint", bit_offset), 64 - block_width
    )


def _find_tile_edges(tile: pa.Table, block_width: int, max_distance: int) -> pa.Table:
    """Return the spanning forest edges for one tile.

    Fingerprints are bit-rotated so that the tile's block forms the top levels of the trie.
    """
    bit_offset = tile["turn"][0].as_py()
    fingerprints = tile["fingerprint"].to_numpy()
    bits = fingerprints.view(np.uint64)
    keys = (bits << np.uint64(bit_offset)) | (bits >> np.uint64(-bit_offset % 64))
    order = np.argsort(keys)
    fingerprints = fingerprints[order]
    roots = fingerprints[
        _compute_component_roots(
            len(keys), Trie(keys[order]).close_pairs(max_distance, block_width)
        )
    ]
    return pa.table(
        {"a": fingerprints[roots != fingerprints], "b": roots[roots != fingerprints]}
    )


def _compute_component_roots(
    num_nodes: int, edge_batches: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the smallest node id in each node's connected component, using union-find."""
    parent = np.arange(num_nodes)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(grandparents := parent[parent[nodes]], parent[nodes]):
            parent[nodes] = grandparents
        return grandparents

    for edges in edge_batches:
        while edges.size:
            edges = find_roots(edges)
            edges = edges[:, edges[0] != edges[1]]
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
    return find_roots(np.arange(num_nodes))
