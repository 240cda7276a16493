"""Exact substring deduplication using suffix ranking with distributed prefix doubling.

Suffixes with the same first `h` bytes share a rank. Sorting them by the pair (own rank, rank of
the suffix `h` bytes ahead) gives the ranks for `2h` bytes (Manber and Myers, 1993). Suffixes with
a unique rank are discarded from later rounds (Dementiev et al., 2008). Those still tied at the
threshold are duplicates. Three optimizations reduce the cost without affecting the result:

- A rank is the position of the earliest suffix in its group. Within a duplicated passage,
  positions and ranks increase together, so each such *run* is run-length encoded as one row.
- Equal strings have the same minimizer, so suffixes far from any duplicate minimizer are
  filtered out up front.
- Identical text chunks, and later identical runs of rank pairs, are deduplicated before ranking.
  This also prevents a heavily duplicated passage from skewing a single task.

Initial ranks come from 64-bit hashes of prefixes a quarter of the threshold long, so a false match
requires a hash collision in every quarter where two strings differ. Chunks are compared by
128-bit digests to avoid shuffling their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.llm.arrays import (
    GOLDEN_RATIO_64,
    find_runs,
    columns,
    from_binary_array,
    merge_spans,
    combine_hashes,
    serialize_table,
    concat_ranges,
    deserialize_table,
)
from rosterfeed.llm.key_index import NO_POSITION, look_up_keys, decode_responses
from rosterfeed.llm.runtime import stage, stage_final_result
from rosterfeed.llm.shards import (
    ShardedCorpus,
    base_position,
    cogroup_by_shard,
    position_to_shard,
    read_shard_texts,
)
from rosterfeed.operators.joins import join_splittable

SHARD_BYTES = 2 << 20
# Runs are split at multiples of this rank to bound the number of distinct runs a task compares.
RANKS_PER_CELL = 256
MIN_CHUNK_BYTES = 24
MAX_CHUNK_BYTES = 1 << 16
BYTES_PER_BATCH = 1 << 15
HASHES_PER_BATCH = 1 << 13

_DIGEST_SCHEMA = "digest_high long, digest_low long"
_RUN_SCHEMA = "skip long, run_length long, rank long"
# One byte is enough, since we only need to know whether a key occurs more than once.
_COUNT_DTYPE = np.uint8


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also occurs earlier.

    Texts are encoded as UTF-8, null is treated as empty, and matches never span documents.
    "Earlier" means a smaller id, or a smaller start offset in the same text. Every row is treated
    as a document and returned: null ids sort last, rows with the same id are ordered by a hash of
    their text, and each extra copy of a row counts as a duplicate of the first.

    The text column is replaced by `kept`, `n_bytes`, `n_removed` and `spans`, the maximal removed
    ranges from `start` to `end` (exclusive). `kept` is binary because a span boundary may split a
    multi-byte character. Existing columns with these names are overwritten; all others are
    preserved. `shard_bytes` does not affect the result.
    """
    corpus = ShardedCorpus.lay_out(
        docs, id_column, text_column, shard_bytes, compressed=True
    )
    return corpus.rewrite(
        stage_final_result(
            docs.sparkSession, lambda: _find_duplicate_spans(corpus, min_bytes)
        ),
        len,
        _remove_spans,
        "kept binary, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>",
    )


def _find_duplicate_spans(corpus: ShardedCorpus, min_bytes: int) -> DataFrame:
    """Return the spans (`position`, `length`) whose suffixes remain tied with an earlier suffix."""
    ranker = _SeedRanker(min_bytes)
    runs = _compute_initial_ranks(corpus, ranker)
    depth = ranker.depth
    while depth < min_bytes:
        offset = min(depth, min_bytes - depth)
        runs = _prefix_doubling_step(runs, offset)
        depth = depth + offset
    duplicates = runs.filter(F.col("rank") < F.col("position"))
    return duplicates.select(
        "position", (F.col("length") + min_bytes - 1).alias("length")
    )


def _compute_initial_ranks(corpus: ShardedCorpus, ranker: _SeedRanker) -> DataFrame:
    """Return runs (`position`, `length`, `rank`) of suffixes tied on `ranker.depth` bytes."""
    expected_keys = 2 * corpus.total_bytes // ranker.choices
    minimizers = look_up_keys(
        corpus.texts, ranker.minimizers, expected_keys, count_type=_COUNT_DTYPE
    )
    chunk_schema = f"position long, suffixes long, {_DIGEST_SCHEMA}"
    chunks = stage(
        cogroup_by_shard(corpus.texts, minimizers, ranker.chunks, chunk_schema)
    )

    digest_columns = ["digest_high", "digest_low"]
    distinct_chunks = chunks.groupBy(*digest_columns, "suffixes").agg(
        F.min("position").alias("position"), (F.count("*") > 1).alias("copied")
    )
    distinct_chunks = distinct_chunks.withColumn("shard", position_to_shard("position"))
    originals_schema = "shard long, suffixes long, chunks binary"
    originals = stage(
        cogroup_by_shard(
            corpus.texts, distinct_chunks, ranker.originals, originals_schema
        )
    )

    num_suffixes = originals.agg(F.sum("suffixes")).first()[0] or 0
    ties = look_up_keys(
        originals, ranker.prefixes, num_suffixes, passes=2, count_type=_COUNT_DTYPE
    )
    ranked = cogroup_by_shard(
        originals, ties, ranker.ranks, f"{_DIGEST_SCHEMA}, {_RUN_SCHEMA}"
    )
    return _propagate_ranks_to_copies(chunks, ranked, digest_columns)


def _prefix_doubling_step(runs: DataFrame, offset: int) -> DataFrame:
    """Re-rank tied suffixes by their own rank and the rank of the suffix `offset` bytes ahead."""
    pairs = stage(
        runs.withColumn("shard", position_to_shard("position"))
        .groupBy("shard")
        .applyInArrow(
            lambda shard_runs: _build_rank_pairs(shard_runs, offset),
            "position long, length long, first long, gap long",
        )
    )
    key_columns = ["gap", "first", "length"]
    distinct_pairs = pairs.groupBy(key_columns).agg(
        F.min("position").alias("position"), F.count("*").alias("copies")
    )
    cell = F.col("first") - F.col("first") % RANKS_PER_CELL
    sorted_pairs = distinct_pairs.repartition("gap", cell).sortWithinPartitions(
        key_columns
    )
    ranked = sorted_pairs.mapInArrow(
        _rerank, f"gap long, first long, length long, {_RUN_SCHEMA}"
    )
    return _propagate_ranks_to_copies(pairs, ranked, key_columns)


def _propagate_ranks_to_copies(
    copies: DataFrame, ranked: DataFrame, join_keys: list[str]
) -> DataFrame:
    return join_splittable(copies, ranked, join_keys).select(
        (F.col("position") + F.col("skip")).alias("position"),
        F.col("run_length").alias("length"),
        "rank",
    )


@dataclass(frozen=True)
class _SeedRanker:
    """Per-shard steps that compute the initial ranks for duplicates of `threshold` bytes."""

    threshold: int

    @property
    def depth(self) -> int:
        return -(-self.threshold // 4)

    @property
    def gram(self) -> int:
        """The n-gram length. A window's minimizer is the n-gram whose leading bytes hash lowest."""
        return -(-self.threshold // 2)

    @property
    def choices(self) -> int:
        return self.threshold - self.gram + 1

    def minimizers(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        text = _ShardText(read_shard_texts(shard))
        anchors, _, _ = self._anchors(text)
        return _hash_windows(text.words, anchors, self.gram), anchors

    def chunks(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        """Split the suffixes in windows with a duplicate minimizer into content-defined chunks.

        Chunk texts overlap so that each contains the first `depth` bytes of all its suffixes.
        """
        text = _ShardText(read_shard_texts(shard))
        anchors, window_starts, window_counts = self._anchors(text)
        keys = _hash_windows(text.words, anchors, self.gram)
        is_duplicate = decode_responses(responses, keys, _COUNT_DTYPE)[0] != NO_POSITION
        suffix_ends = window_starts + window_counts + self.threshold - self.depth
        span_starts, span_ends = merge_spans(
            window_starts[is_duplicate], suffix_ends[is_duplicate]
        )

        anchor_boundaries = anchors[np.diff(anchors, prepend=0) >= MIN_CHUNK_BYTES]
        fixed_boundaries = np.arange(0, len(text.content), MAX_CHUNK_BYTES)
        boundaries = np.unique(
            np.concatenate(
                [anchor_boundaries, fixed_boundaries, span_starts, span_ends]
            )
        )
        in_span = np.searchsorted(
            span_ends, boundaries[:-1], "right"
        ) < np.searchsorted(span_starts, boundaries[1:])
        starts = boundaries[:-1][in_span]
        suffix_counts = np.diff(boundaries)[in_span]
        digests = b"".join(
            map(xxhash.xxh3_128_digest, self._quote(text, starts, suffix_counts))
        )
        digest_halves = np.frombuffer(digests, np.int64)
        return pa.table(
            {
                "position": starts + base_position(shard),
                "suffixes": suffix_counts,
                "digest_high": digest_halves[::2],
                "digest_low": digest_halves[1::2],
            }
        )

    def originals(self, shard: pa.Table, chunks: pa.Table) -> pa.Table:
        """Serialize the chunks that first occur in this shard, with their texts, into one row."""
        chunks = chunks.drop_columns("shard").sort_by("position")
        positions, suffix_counts = columns(chunks, "position", "suffixes")
        texts = self._quote(
            _ShardText(read_shard_texts(shard)),
            positions - base_position(shard),
            suffix_counts,
        )
        serialized = serialize_table(
            chunks.append_column("text", pa.array(texts, pa.binary()))
        )
        return pa.table(
            {
                "shard": shard["shard"],
                "suffixes": [suffix_counts.sum()],
                "chunks": [serialized],
            }
        )

    def prefixes(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, positions = self._prefixes(deserialize_table(shard["chunks"][0]))
        return hashes, positions - base_position(shard)

    def ranks(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        chunks = deserialize_table(shard["chunks"][0])
        suffix_counts, has_copies = columns(chunks, "suffixes", "copied")
        hashes, positions = self._prefixes(chunks)
        first_positions, _ = decode_responses(responses, hashes, _COUNT_DTYPE)
        is_tied = (first_positions != NO_POSITION) | np.repeat(
            has_copies, suffix_counts
        )
        digests = chunks.select(["digest_high", "digest_low"])
        return _encode_runs(
            digests, suffix_counts, np.minimum(first_positions, positions), is_tied
        )

    def _prefixes(self, chunks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the `depth`-byte prefix hash and the position of each suffix in the chunks."""
        positions, suffix_counts = columns(chunks, "position", "suffixes")
        sizes = suffix_counts + self.depth - 1
        words = _sliding_uint64_words(
            from_binary_array(chunks["text"], np.uint8).tobytes()
        )
        hashes = _hash_windows(
            words, concat_ranges(np.cumsum(sizes) - sizes, suffix_counts), self.depth
        )
        return hashes, concat_ranges(positions, suffix_counts)

    def _quote(
        self, text: _ShardText, starts: np.ndarray, suffix_counts: np.ndarray
    ) -> list[bytes]:
        ends = starts + suffix_counts + self.depth - 1
        return [
            text.content[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def _anchors(self, text: _ShardText) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each minimizer's offset, the start of its first window, and its window count."""
        minimizer_offsets = np.full(len(text.content), -1, np.int32)
        for start in range(
            0, len(minimizer_offsets) - self.choices + 1, BYTES_PER_BATCH
        ):
            words = text.words[start : start + BYTES_PER_BATCH + self.choices - 1]
            minima = (
                (_mask_leading_bytes(words, self.gram) * GOLDEN_RATIO_64)
                >> np.uint64(32)
                << np.uint64(32)
            )
            minima |= np.arange(start, start + len(words), dtype=np.uint64)
            width = 1
            while width < self.choices:
                step = min(width, self.choices - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            minimizer_offsets[start : start + len(minima)] = minima.astype(np.int32)
        tail_starts = np.maximum(text.starts, text.ends - self.threshold + 1)
        minimizer_offsets[concat_ranges(tail_starts, text.ends + 1 - tail_starts)] = -1
        window_starts, window_counts = find_runs(minimizer_offsets)
        is_valid = minimizer_offsets[window_starts] >= 0
        return (
            minimizer_offsets[window_starts[is_valid]].astype(np.int64),
            window_starts[is_valid],
            window_counts[is_valid],
        )


class _ShardText:
    """A shard's concatenated texts, each followed by one separator byte."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(text) for text in texts])
        self.content = b"\0".join([*texts, b""])
        self.words = _sliding_uint64_words(self.content)
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes


def _sliding_uint64_words(content: bytes) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64."""
    return np.ndarray(len(content), "<u8", content + bytes(8), strides=(1,))


def _mask_leading_bytes(words: np.ndarray, count: int) -> np.ndarray:
    return words & np.uint64((1 << 8 * min(8, count)) - 1)


def _hash_windows(words: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` bytes at each offset, in blocks small enough to fit in the CPU cache."""
    hashes = np.zeros(len(offsets), np.uint64)
    for start in range(0, len(offsets), HASHES_PER_BATCH):
        block = slice(start, start + HASHES_PER_BATCH)
        for consumed in range(0, width, 8):
            hashes[block] = combine_hashes(
                hashes[block],
                _mask_leading_bytes(words[offsets[block] + consumed], width - consumed),
            )
    return hashes


def _build_rank_pairs(runs: pa.Table, offset: int) -> pa.Table:
    """Return runs of rank pairs (`first`, `first + gap`) for a shard's suffixes with both ranks."""
    positions, lengths, ranks = columns(
        runs.sort_by("position"), "position", "length", "rank"
    )
    shifts = ranks - positions
    group_starts, group_sizes = find_runs(
        shifts, positions + lengths - np.cumsum(lengths)
    )
    starts = positions[group_starts]
    shifts = shifts[group_starts]
    ends = (positions + lengths)[group_starts + group_sizes - 1]

    first_cells = (starts + shifts) // RANKS_PER_CELL + 1
    num_crossings = (ends + shifts) // RANKS_PER_CELL + 1 - first_cells
    cell_boundaries = concat_ranges(
        first_cells, num_crossings
    ) * RANKS_PER_CELL - np.repeat(shifts, num_crossings)
    boundaries = np.sort(
        np.concatenate([starts, ends, starts - offset, ends - offset, cell_boundaries])
    )
    low, high = boundaries[:-1], boundaries[1:]
    first_run, second_run = (
        np.searchsorted(starts, points, "right") - 1 for points in (low, low + offset)
    )
    has_pair = (
        (low < high)
        & (first_run >= 0)
        & (low < ends[first_run])
        & (low + offset < ends[second_run])
    )
    pairs = {
        "position": low,
        "length": high - low,
        "first": low + shifts[first_run],
        "gap": offset + shifts[second_run] - shifts[first_run],
    }
    return pa.table(pairs).filter(has_pair)


def _rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank sorted runs of pairs batch by batch, buffering the last cell until it is complete."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        pairs = pa.Table.from_batches([*buffered, batch])
        last_cell_start = _find_cell_ranges(pairs)[0][-1]
        yield from _rank_cells(pairs[:last_cell_start]).to_batches()
        buffered = pairs[last_cell_start:].to_batches()
    if buffered:
        yield from _rank_cells(pa.Table.from_batches(buffered)).to_batches()


def _find_cell_ranges(pairs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    gaps, first_ranks = columns(pairs, "gap", "first")
    return find_runs(gaps, first_ranks // RANKS_PER_CELL)


def _rank_cells(pairs: pa.Table) -> pa.Table:
    """Set each suffix's rank to the earliest position with the same rank pair."""
    first_ranks, lengths, positions, copy_counts = columns(
        pairs, "first", "length", "position", "copies"
    )
    _, cell_sizes = _find_cell_ranges(pairs)
    cell_ids = np.repeat(np.arange(len(cell_sizes)), cell_sizes)
    slots = concat_ranges(
        cell_ids * RANKS_PER_CELL + first_ranks % RANKS_PER_CELL, lengths
    )
    min_positions = np.full(len(cell_sizes) * RANKS_PER_CELL, NO_POSITION)
    np.minimum.at(min_positions, slots, concat_ranges(positions, lengths))
    is_tied = np.bincount(slots, np.repeat(copy_counts, lengths))[slots] > 1
    return _encode_runs(
        pairs.select(["gap", "first", "length"]), lengths, min_positions[slots], is_tied
    )


def _encode_runs(
    key_table: pa.Table,
    suffix_counts: np.ndarray,
    ranks: np.ndarray,
    is_tied: np.ndarray,
) -> pa.Table:
    """Run-length encode each key's tied suffixes; `skip` is a run's offset within that key."""
    row_indices = np.repeat(np.arange(len(suffix_counts)), suffix_counts)
    offsets = concat_ranges(np.zeros_like(suffix_counts), suffix_counts)
    starts, lengths = find_runs(row_indices, ranks - offsets, is_tied)
    starts, lengths = starts[is_tied[starts]], lengths[is_tied[starts]]
    keys = dict(
        zip(key_table.column_names, key_table.take(row_indices[starts]).columns)
    )
    return pa.table(
        {**keys, "skip": offsets[starts], "run_length": lengths, "rank": ranks[starts]}
    )


def _remove_spans(
    text: bytes | None, n_bytes: int, spans: list[tuple[int, int]]
) -> tuple:
    boundaries = [0, *(bound for span in spans for bound in span), n_bytes]
    remaining = b"".join(
        (text or b"")[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return remaining, n_bytes, n_bytes - len(remaining), spans
