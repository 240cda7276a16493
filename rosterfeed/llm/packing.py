"""Pack documents into fixed-length training sequences using best-fit-decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The three steps are `chunk_documents`, `pack_pieces` and `assemble_sequences`.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.llm.runtime import required_group_count, ship_library, stage
from rosterfeed.llm.texts import annotate_texts
from rosterfeed.llm.tokenizing import TOKEN_ID_BYTES, encoder_for, serialize_token_ids

SEQUENCE_TOKENS = 2_048
PIECES_PER_POOL = 100_000


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    *,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into full windows plus a remainder.

    Each piece has the document id, `start` (its token offset in the document), `length`,
    `doc_tokens` and `token_ids` (binary, little-endian uint32). A null or empty text yields only
    `end_id`. Every row is treated as a document, even if its id is null or duplicated. Other
    columns are ignored. `tokenizer_file` is read on the driver, so executors do not need a copy.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    window_bytes = capacity * TOKEN_ID_BYTES

    def tokenize_and_chunk(texts: list[bytes]) -> list[tuple]:
        encoded_docs = [
            ids + serialize_token_ids(end_id)
            for ids in encoder_for(broadcast_tokenizer.value).encode(texts)
        ]
        return [
            (
                len(ids) // TOKEN_ID_BYTES,
                [
                    ids[start : start + window_bytes]
                    for start in range(0, len(ids), window_bytes)
                ],
            )
            for ids in encoded_docs
        ]

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pieces = annotate_texts(
        texts, "text", tokenize_and_chunk, "doc_tokens long, windows array<binary>"
    ).select(
        "id", "doc_tokens", F.posexplode_outer("windows").alias("number", "token_ids")
    )
    return pieces.select(
        F.col("id").alias(id_column),
        (F.col("number").cast("long") * capacity).alias("start"),
        (F.octet_length("token_ids") / TOKEN_ID_BYTES).cast("long").alias("length"),
        "doc_tokens",
        "token_ids",
    )


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece. `length` must be from 1 to `capacity`.

    Pieces are hash-partitioned into pools of about `pool_pieces`, and each pool is packed
    independently using only the lengths. Offsets are contiguous, but sequence ids may have gaps.
    Pieces of equal length are interchangeable and are placed in read order. All input columns are
    preserved, except that existing `sequence_id` and `offset` columns are overwritten.
    """
    ship_library(pieces.sparkSession)
    indexed_pieces = stage(
        pieces.select(
            F.monotonically_increasing_id().alias("number"),
            F.struct("*").alias("piece"),
        )
    )
    num_pools = required_group_count(indexed_pieces.count(), pool_pieces)
    assignments = (
        indexed_pieces.select(
            "number",
            "piece.length",
            F.pmod(F.xxhash64("number"), num_pools).alias("pool"),
        )
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, num_pools, capacity),
            "number long, sequence_id long, offset long",
        )
    )
    piece = F.col("piece").withField("sequence_id", F.col("sequence_id"))
    piece = piece.withField("offset", F.col("offset"))
    return (
        indexed_pieces.join(assignments, "number")
        .select(piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, *, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, piece `offsets` and `token_ids`.

    Token ids are padded to `capacity` unless the token count is already a power of two.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("pieces"),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(serialize_token_ids(pad_id).hex()), pad_length.cast("int"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.concat(token_ids, padding).alias("token_ids"),
    )


class WindowCapacityTree:
    """A max segment tree that indexes windows by their remaining capacity."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, remaining: int) -> None:
        self._windows[remaining].append(window)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` with its remaining capacity, or return None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._first_leaf
        window = self._windows[remaining].pop()
        self._refresh(remaining)
        return window, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        max_remaining = remaining if self._windows[remaining] else 0
        while node and self._most_room[node] != max_remaining:
            self._most_room[node] = max_remaining
            node, max_remaining = node // 2, max(
                max_remaining, self._most_room[node ^ 1]
            )


def pack_best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Place each length, in order, in its best-fit window and return the (window, offset) pairs."""
    windows = WindowCapacityTree(capacity)
    num_windows = 0
    assignments = []
    for length in lengths:
        if not length or not 0 < length <= capacity:
            raise ValueError(f"a piece of length {length} fits no window of {capacity}")
        window, remaining = windows.take_tightest(length) or (num_windows, capacity)
        num_windows = max(num_windows, window + 1)
        assignments.append((window, capacity - remaining))
        if remaining > length:
            windows.add(window, remaining - length)
    return assignments


def _pack_pool(pool: pa.Table, num_pools: int, capacity: int) -> pa.Table:
    pool = pool.sort_by([("length", "descending"), ("number", "ascending")])
    windows, offsets = np.array(pack_best_fit(pool["length"].to_pylist(), capacity)).T
    sequence_ids = windows * num_pools + pool["pool"].to_numpy()
    return pa.table(
        {"number": pool["number"], "sequence_id": sequence_ids, "offset": offsets}
    )
