"""Word-level exact substring deduplication using fixed-size anchor blocks.

1. Split documents into half-window blocks and index them. The first occurrence of any window
   contains one complete block.
2. Probe the index with every rolling block in the corpus.
3. Extend all hits of a block together, word by word, in both directions. Hits stay grouped while
   their words match, which avoids pairwise comparisons.
4. Stop extending a hit where the next block's hit covers the match. Merging a document's extended
   hits then gives its maximal repeats.

Hashes are only used to group candidates. Duplicates are confirmed by comparing the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.llm.arrays import (
    GOLDEN_RATIO_64,
    find_runs,
    columns,
    merge_spans,
    combine_hashes,
    concat_ranges,
    rolling_hashes,
)
from rosterfeed.llm.key_index import NOT_INDEXED, look_up_keys, decode_responses
from rosterfeed.llm.runtime import required_group_count, stage, stage_final_result
from rosterfeed.llm.shards import (
    SHARD_BYTES,
    ShardedCorpus,
    base_position,
    cogroup_by_shard,
    read_shard_texts,
)

HOT_KEY_HITS = 2_000
HITS_PER_BUCKET = 10_000
NEIGHBOURING_BLOCKS = 16
BYTES_PER_WORD = 5

# Each index bucket holds a bounded number of blocks, so false positives stay rare at any scale.
# Each one costs an extra comparison of words but does not affect the result.
_KEY = np.uint32


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window_words: int = 20,
    shard_bytes: int = SHARD_BYTES,
    crowded_hits: int = HOT_KEY_HITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of `window_words` words that also occurs earlier in the input.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by id (nulls
    last), then text hash, then start offset. Each row is treated as a document and returned, so a
    duplicate row counts as a repeat of its first copy.

    Removed words are dropped along with their trailing whitespace; null text stays null. Adds
    `n_words`, `n_removed` and `repeats`, the maximal removed spans as word offsets from `start` to
    `end` (exclusive). These replace existing columns of the same names; all others are preserved.
    `shard_bytes` and `crowded_hits` (the hot key threshold) control task size and do not affect
    the result.
    """
    corpus = ShardedCorpus.lay_out(docs, id_column, text_column, shard_bytes)
    matcher = _AnchorMatcher(window_words, crowded_hits)
    result_df = corpus.rewrite(
        stage_final_result(
            docs.sparkSession, lambda: _find_duplicate_spans(corpus, matcher)
        ),
        lambda text: len(text.split()),
        _remove_spans,
        f"`{text_column}` binary, n_words long, n_removed long, "
        "repeats array<struct<start: long, end: long>>",
    )
    added_columns = [name for name in result_df.columns if name not in docs.columns]
    input_columns = [name for name in docs.columns if name in result_df.columns]
    result_df = result_df.withColumn(text_column, F.col(text_column).cast("string"))
    return result_df.select(*(f"`{name}`" for name in input_columns + added_columns))


def _find_duplicate_spans(corpus: ShardedCorpus, matcher: _AnchorMatcher) -> DataFrame:
    """Return possibly overlapping spans (`position`, `length`) that cover all duplicate words."""
    estimated_words = corpus.total_bytes // BYTES_PER_WORD
    responses_df = look_up_keys(
        corpus.texts, matcher.probes, estimated_words, key_type=_KEY
    )
    hit_schema = "anchor long, position long, length long, lead long, words binary"
    hits_df = stage(
        cogroup_by_shard(corpus.texts, responses_df, matcher.hits, hit_schema)
    )

    bucket = F.pmod("anchor", required_group_count(hits_df.count(), HITS_PER_BUCKET))
    candidates_df = hits_df.filter(F.isnotnull("words")).withColumn("anchor", bucket)
    extended_df = candidates_df.groupBy("anchor").applyInArrow(
        lambda bucket_hits: matcher.extend(bucket_hits), "position long, length long"
    )
    confirmed_df = hits_df.filter(F.isnull("words"))
    return extended_df.unionByName(confirmed_df.select("position", "length"))


class _ShardWords:
    """A tokenized shard with shard-wide word offsets and rolling block hashes.

    `probes` holds every offset where a full block fits in a document at least one window long.
    `first` and `stop` hold the start and end offsets of each probe's document.
    """

    def __init__(self, shard: pa.Table, block_size: int, window_size: int):
        word_hashes, self.lines = [], []
        for text in read_shard_texts(shard):
            words = [*text.split(), b""]
            word_hashes.append(
                np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            )
            self.lines.append(b" ".join(words))
        doc_lengths = np.array([len(doc_hashes) - 1 for doc_hashes in word_hashes])
        doc_starts = np.cumsum(doc_lengths + 1) - doc_lengths - 1
        probe_counts = np.where(
            doc_lengths >= window_size, doc_lengths - block_size + 1, 0
        )
        self.blocks = rolling_hashes(np.concatenate(word_hashes), block_size)
        self.probes = concat_ranges(doc_starts, probe_counts)
        self.first = np.repeat(doc_starts, probe_counts)
        self.stop = np.repeat(doc_starts + doc_lengths, probe_counts)

    def quote(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words in each range, joined by single spaces."""
        content = b" ".join([b"", *self.lines, b""])
        space_offsets = np.flatnonzero(np.frombuffer(content, np.uint8) == ord(" "))
        return (
            content[a + 1 : b]
            for a, b in zip(
                space_offsets[starts].tolist(), space_offsets[ends].tolist()
            )
        )


@dataclass(frozen=True)
class _AnchorMatcher:
    window: int
    crowded_hits: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probes(self, shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return all rolling block hashes and their offsets, or `NOT_INDEXED` if not block-aligned."""
        words = _ShardWords(shard, self.block, self.window)
        is_aligned = (words.probes - words.first) % self.block == 0
        return words.blocks[words.probes], np.where(
            is_aligned, words.probes, NOT_INDEXED
        )

    def hits(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        """Return each hit with its context `words`, of which `lead` precede the block.

        The hits of a hot block would not fit in one task, so each is expanded into the windows
        that contain it, keyed by window hash. A context already seen in this shard is a confirmed
        duplicate if it is at least one window long. Those are merged into spans with null `words`.
        """
        words = _ShardWords(shard, self.block, self.window)
        first_positions, hit_counts = decode_responses(
            responses, words.blocks[words.probes]
        )
        is_hit = first_positions <= words.probes + base_position(shard)
        hit_offsets = words.probes[is_hit]
        is_hot = hit_counts[is_hit] > self.crowded_hits
        starts = np.maximum(hit_offsets - self.block + 1, words.first[is_hit])
        ends = np.minimum(hit_offsets + self.window, words.stop[is_hit])

        hot_starts, hot_ends = merge_spans(
            starts[is_hot], ends[is_hot] - self.window + 1
        )
        window_starts = concat_ranges(hot_starts, hot_ends - hot_starts)
        last_block_hashes = words.blocks[window_starts + self.window - self.block]
        window_hashes = combine_hashes(
            words.blocks[window_starts] * GOLDEN_RATIO_64, last_block_hashes
        )

        shuffle_keys = self._meeting_places(
            words.blocks[hit_offsets], first_positions[is_hit], hit_counts[is_hit]
        )
        anchors = np.append(shuffle_keys[~is_hot], window_hashes).view(np.int64)
        starts = np.append(starts[~is_hot], window_starts)
        ends = np.append(ends[~is_hot], window_starts + self.window)
        prefix_lengths = np.append(hit_offsets[~is_hot], window_starts) - starts
        first_seen: dict[tuple, int] = {}
        dedup_keys = zip(
            anchors.tolist(), prefix_lengths.tolist(), words.quote(starts, ends)
        )
        contexts = [
            key[2] if first_seen.setdefault(key, i) == i else None
            for i, key in enumerate(dedup_keys)
        ]
        hits = pa.table(
            {
                "anchor": anchors,
                "position": starts + base_position(shard),
                "length": ends - starts,
                "lead": prefix_lengths,
                "words": pa.array(contexts, pa.binary()),
            }
        )
        # A context truncated at a document boundary may be too short to contain a duplicate window.
        local_duplicates = hits.filter(
            hits["words"].is_null().to_numpy() & (ends - starts >= self.window)
        )
        confirmed_spans = _merge_duplicate_spans(
            *columns(local_duplicates, "position", "length")
        )
        return pa.concat_tables(
            [hits.drop_null(), confirmed_spans], promote_options="default"
        )

    def _meeting_places(
        self,
        block_hashes: np.ndarray,
        first_positions: np.ndarray,
        hit_counts: np.ndarray,
    ) -> np.ndarray:
        """Return each block's shuffle key, shared by blocks whose first occurrences are nearby.

        This co-locates a passage's overlapping contexts, which improves shuffle compression and
        lets their extended spans be merged. Frequent blocks keep their own key so that no key
        exceeds `crowded_hits` hits.
        """
        region_ids = (first_positions // (NEIGHBOURING_BLOCKS * self.block)).astype(
            np.uint64
        )
        is_rare = hit_counts <= self.crowded_hits // NEIGHBOURING_BLOCKS
        return np.where(
            is_rare, combine_hashes(region_ids, GOLDEN_RATIO_64), block_hashes
        )

    def extend(self, hits: pa.Table) -> pa.Table:
        """Extend hits and return the spans that match an earlier hit for at least one window."""
        hits = hits.sort_by("position").combine_chunks()
        positions, lengths, prefix_lengths = columns(hits, "position", "length", "lead")
        order = np.argsort(positions + prefix_lengths, kind="stable")
        words = pc.split_pattern(hits["words"].chunk(0), b" ").flatten()

        # One column per hit, aligned so that all blocks occupy the same rows. Zero is padding.
        max_prefix = self.block - 1
        word_ids = np.zeros((max_prefix + self.window, len(hits)), np.int64)
        hit_indices = np.repeat(np.arange(len(hits)), lengths)
        word_ids[concat_ranges(max_prefix - prefix_lengths, lengths), hit_indices] = (
            _factorize(words) + 1
        )
        word_ids = word_ids[:, order]
        block_starts = (positions + prefix_lengths)[order]

        block_groups = reduce(
            _refine_groups, word_ids[max_prefix : max_prefix + self.block]
        )
        left_groups = list(
            accumulate(
                word_ids[:max_prefix][::-1], _refine_groups, initial=block_groups
            )
        )
        right_groups = list(
            accumulate(
                word_ids[max_prefix + self.block :],
                _refine_groups,
                initial=block_groups,
            )
        )

        starts = block_starts.copy()
        ends = block_starts.copy()
        for shift in range(self.block):
            window_groups = _refine_groups(left_groups[shift], right_groups[-1 - shift])
            first_positions = block_starts[
                find_runs(np.maximum.accumulate(window_groups))[0]
            ]
            is_duplicate = (
                (first_positions[window_groups] < block_starts)
                & (word_ids[max_prefix - shift] > 0)
                & (word_ids[-1 - shift] > 0)
            )
            starts[is_duplicate] = block_starts[is_duplicate] - shift
            ends[is_duplicate] = np.maximum(
                ends[is_duplicate], starts[is_duplicate] + self.window
            )
        has_match = ends > starts
        return _merge_duplicate_spans(starts[has_match], (ends - starts)[has_match])


def _merge_duplicate_spans(positions: np.ndarray, lengths: np.ndarray) -> pa.Table:
    """Merge spans into the smallest set that covers the same words."""
    starts, ends = merge_spans(positions, positions + lengths)
    return pa.table({"position": starts, "length": ends - starts})


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _refine_groups(groups: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Subdivide groups of hits by one additional word."""
    return _factorize(pa.array((groups << 32) | words))


def _remove_spans(
    text: bytes | None, n_words: int, repeats: list[tuple[int, int]]
) -> tuple:
    if repeats:
        content = np.frombuffer(text, np.uint8)
        is_whitespace = (content == ord(" ")) | (
            (content >= ord("\t")) & (content <= ord("\r"))
        )
        word_starts = np.append(
            np.flatnonzero(~is_whitespace & np.append(True, is_whitespace[:-1])),
            len(text),
        )
        slice_bounds = [0, *word_starts[np.ravel(repeats)].tolist(), len(text)]
        text = b"".join(
            text[a:b] for a, b in zip(slice_bounds[::2], slice_bounds[1::2])
        )
    return text, n_words, sum(end - start for start, end in repeats), repeats
