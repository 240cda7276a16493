"""Benchmark contamination detection using approximate string matching.

By the q-gram lemma, a passage of `n` characters and a copy within `k` edits share at least
`n + 1 - q * (k + 1)` q-grams, all on `k + 1` adjacent diagonals. Few diagonal bands have that many
hits, and only those candidates are aligned (Rasmussen, Stoye and Myers, "Efficient q-Gram Filters
for Finding All Epsilon-Matches over a Given Length", 2006). The filter has no false negatives.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.llm.arrays import bounded_slices, find_runs, concat_ranges
from rosterfeed.llm.runtime import required_group_count, stage
from rosterfeed.llm.texts import annotate_texts

MAX_INDEX_CHARS = 4_000_000
PASSAGES_PER_REGION = 256
CHARS_PER_BATCH = 1 << 17
HITS_AT_ONCE = 1 << 21
ALIGNMENTS_PER_BATCH = 1 << 14

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for fuzzy matching of benchmark items.

    A text matches an item if it contains any of the item's passages within `max_edits` edits.
    Passages are sliding windows of `passage_chars` characters. A shorter item is treated as a
    single passage with a proportionally lower edit limit. Items shorter than `min_chars` are
    ignored because they would cause false positives.

    `step` is the window stride, and the last window is always included. With a `step` above 1,
    detection is only guaranteed for excerpts of at least `passage_chars + step - 1` characters.
    """

    passage_chars: int = 80
    max_edits: int = 6
    step: int = 1
    q: int = 9
    min_chars: int = 30

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "q, min_chars and passage_chars must be positive and ascending"
            )
        if self.q * (self.max_edits + 1) > self.passage_chars:
            raise ValueError("a match need not share any q-gram: lower q or max_edits")

    def edits(self, length: int) -> int:
        return min(length * self.max_edits // self.passage_chars, length // self.q - 1)

    def shared_grams(self, length: int) -> int:
        return length + 1 - self.q * (self.edits(length) + 1)

    def passage_starts(self, item_chars: int) -> list[int]:
        last_start = max(0, item_chars - self.passage_chars)
        return (
            [*range(0, last_start, self.step), last_start]
            if item_chars >= self.min_chars
            else []
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    rule: MatchRule = MatchRule(),
    index_chars: int = MAX_INDEX_CHARS,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag and a `matches` array with one entry per matched benchmark item.

    Each entry has the `item_id`, the minimum `edits` over all matching passages, and the character
    span from `start` to `end` (exclusive) covering the matches. Matching is case-insensitive and
    treats each run of non-alphanumeric characters as a single space. Null or empty documents and
    benchmark items never match. Rows are evaluated independently, and existing `contaminated` and
    `matches` columns are overwritten.

    The benchmark is broadcast in shards of about `index_chars` characters. Each shard requires one
    pass over the documents.
    """
    items_df = benchmark.select(
        F.col(item_id_column).alias("id"), F.col(item_text_column).alias("text")
    )
    items_df = stage(items_df.dropna(subset="text").distinct())
    num_shards = required_group_count(
        items_df.agg(F.sum(F.length("text"))).first()[0] or 0, index_chars
    )
    id_type = items_df.schema["id"].dataType.simpleString()
    match_type = (
        f"array<struct<item_id: {id_type}, edits: int, start: long, end: long>>"
    )

    matches_df = docs.select(
        F.struct("*").alias("row"), F.array().cast(match_type).alias("matches")
    )
    for shard in range(num_shards):
        shard_items = items_df.filter(
            F.pmod(F.xxhash64("text"), num_shards) == shard
        ).collect()
        index = docs.sparkSession.sparkContext.broadcast(QGramIndex(shard_items, rule))
        matches_df = annotate_texts(
            stage(matches_df) if shard else matches_df,
            f"row.{text_column}",
            lambda batch, index=index: [
                (matches,) for matches in index.value.matches(batch)
            ],
            f"found {match_type}",
        ).select("row", F.sort_array(F.concat("matches", "found")).alias("matches"))
    row = F.col("row").withField("contaminated", F.size("matches") > 0)
    return matches_df.select(
        row.withField("matches", F.col("matches")).alias("row")
    ).select("row.*")


def normalise(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points and their positions in the original text."""
    normalized = _build_normalization_table()[
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ]
    keep_mask = normalized != _SPACE
    keep_mask[1:] |= normalized[:-1] != _SPACE
    positions = np.flatnonzero(keep_mask)
    if len(positions) and normalized[positions[-1]] == _SPACE:
        positions = positions[:-1]
    return normalized[positions], positions


class QGramIndex:
    """Inverted q-gram index of benchmark items. Long items are split into overlapping regions.

    Each hit is encoded as a single integer, `region * stride + diagonal`, so sorting a text's hits
    groups them by band. The diagonal is the text offset at which the region would start.
    """

    def __init__(self, items: Sequence[tuple], rule: MatchRule):
        self._rule = rule
        self._item_ids, regions, passages = [], [], []
        for item_id, text in items:
            chars, _ = normalise(text)
            starts = np.array(rule.passage_starts(len(chars)))
            for i in range(0, len(starts), PASSAGES_PER_REGION):
                passage_starts = starts[i : i + PASSAGES_PER_REGION]
                self._item_ids.append(item_id)
                regions.append(
                    chars[passage_starts[0] : passage_starts[-1] + rule.passage_chars]
                )
                passages.append(passage_starts - passage_starts[0])
        if not regions:
            return

        sizes = np.array([len(region) for region in regions])
        self._chars = np.concatenate(regions)
        self._region_starts = np.cumsum(sizes) - sizes
        self._passages = np.concatenate(passages)
        self._passage_bounds = np.cumsum([0, *map(len, passages)])
        self._lengths = np.minimum(sizes, rule.passage_chars)
        self._edits = np.array([rule.edits(length) for length in self._lengths])
        self._needed = np.array([rule.shared_grams(length) for length in self._lengths])
        self._margin = int(sizes.max()) + rule.max_edits
        self._stride = CHARS_PER_BATCH + 6 * self._margin

        self._bits = min(24, len(self._chars).bit_length() + 4)
        gram_counts = sizes - rule.q + 1
        slots = self._slots(self._chars)[
            concat_ranges(self._region_starts, gram_counts)
        ]
        base_offsets = np.arange(len(regions)) * self._stride + self._margin
        self._postings = -concat_ranges(-base_offsets, gram_counts)[np.argsort(slots)]
        counts = np.bincount(slots, minlength=1 << self._bits)
        self._occupied = counts > 0
        self._posting_bounds = np.append(0, np.cumsum(counts)).astype(np.int32)

    def matches(self, texts: list[bytes]) -> list[list[tuple]]:
        """Return a list of `(item_id, edits, start, end)` matches for each text."""
        if not self._item_ids:
            return [[] for _ in texts]
        chars, positions = zip(
            *(normalise(text.decode(errors="replace")) for text in texts)
        )
        # The separator is longer than the edit limit, so no match can span two texts.
        separator = np.zeros(self._rule.max_edits + 1, np.uint32)
        starts = np.cumsum(
            [0, *(len(text_chars) + len(separator) for text_chars in chars)]
        )
        corpus = np.concatenate(
            [part for text_chars in chars for part in (text_chars, separator)]
        )

        results: list[dict] = [{} for _ in texts]
        for region, edits, end in self._search(corpus, 0):
            length, item_id = self._lengths[region], self._item_ids[region]
            text_idx = np.searchsorted(starts, end - 1 - length // 2, "right") - 1
            bounds = np.array([end - length, end - 1]) - starts[text_idx]
            first, last = positions[text_idx].take(bounds, mode="clip").tolist()
            min_edits, low, high = results[text_idx].get(
                item_id, (edits, first, last + 1)
            )
            results[text_idx][item_id] = (
                min(min_edits, edits),
                min(low, first),
                max(high, last + 1),
            )
        return [
            [(item_id, *match) for item_id, match in by_item.items()]
            for by_item in results
        ]

    def _search(self, text: np.ndarray, offset: int) -> Iterator[tuple[int, int, int]]:
        """Yield `(region, edits, end)` for each match.

        A text that is too long or has too many hits is recursively split into overlapping halves.
        """
        overlap = self._rule.passage_chars + self._rule.max_edits
        can_split = len(text) > 4 * overlap
        hits = (
            None
            if can_split and len(text) > CHARS_PER_BATCH
            else self._hits(text, can_split)
        )
        if hits is None:
            middle = len(text) // 2
            yield from self._search(text[: middle + overlap], offset)
            yield from self._search(text[middle:], offset + middle)
            return
        regions, diagonals = self._full_bands(hits)
        counts = self._passage_bounds[regions + 1] - self._passage_bounds[regions]
        for batch in bounded_slices(counts, ALIGNMENTS_PER_BATCH):
            passages = self._passages[
                concat_ranges(self._passage_bounds[regions[batch]], counts[batch])
            ]
            region_ids = np.repeat(regions[batch], counts[batch])
            edits, ends = banded_alignment(
                self._chars,
                self._region_starts[region_ids] + passages,
                self._lengths[region_ids],
                text,
                np.repeat(diagonals[batch], counts[batch]) + passages,
                self._rule.max_edits,
            )
            is_match = edits <= self._edits[region_ids]
            yield from zip(
                *(arr[is_match].tolist() for arr in (region_ids, edits, ends + offset))
            )

    def _hits(self, text: np.ndarray, enforce_limit: bool) -> np.ndarray | None:
        slots = self._slots(text)
        positions = np.flatnonzero(self._occupied[slots])
        slots = slots[positions]
        starts = self._posting_bounds[slots]
        counts = self._posting_bounds[slots + 1] - starts
        if enforce_limit and counts.sum() > HITS_AT_ONCE:
            return None
        return np.sort(
            self._postings[concat_ranges(starts, counts)] + np.repeat(positions, counts)
        )

    def _full_bands(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the region and lowest diagonal of each band that meets the q-gram threshold."""
        shifted = hits[self._needed.min() - 1 :]
        band_starts = hits[: len(shifted)][
            shifted - hits[: len(shifted)] <= self._rule.max_edits
        ]
        band_starts = band_starts[find_runs(band_starts)[0]]
        regions, diagonals = np.divmod(band_starts, self._stride)
        band_ends = band_starts + self._edits[regions]
        counts = np.searchsorted(hits, band_ends, "right") - np.searchsorted(
            hits, band_starts
        )
        is_candidate = counts >= self._needed[regions]
        return regions[is_candidate], diagonals[is_candidate] - self._margin

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Return each q-gram's hash slot. Collisions add spurious hits but never drop a match."""
        hashes = np.zeros(max(0, len(chars) - self._rule.q + 1), np.uint32)
        for offset in range(self._rule.q):
            hashes += chars[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return (hashes >> np.uint32(32 - self._bits)).astype(np.int64)


def banded_alignment(
    patterns: np.ndarray,
    pattern_starts: np.ndarray,
    lengths: np.ndarray,
    text: np.ndarray,
    text_starts: np.ndarray,
    reach: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Align a batch of patterns, each within `reach` diagonals of its start offset in the text.

    Returns the edit distance, capped at `reach + 1`, and the end offset of each best alignment.
    """
    band = np.arange(-reach, reach + 1, dtype=np.int16)[:, None]
    padded = np.pad(text, 1)
    edits = np.full(len(lengths), reach + 1)
    ends = np.zeros(len(lengths), np.int64)
    active, pos = np.arange(len(lengths)), 0
    costs = np.zeros((len(band), len(active)), np.int16)
    while len(active):
        text_chars = padded.take(text_starts[active] + pos + 1 + band, mode="clip")
        next_costs = costs + (text_chars != patterns[pattern_starts[active] + pos])
        next_costs[:-1] = np.minimum(next_costs[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(next_costs - band, axis=0) + band
        pos += 1
        min_costs = costs.min(axis=0)
        is_finished = lengths[active] == pos
        finished = active[is_finished]
        edits[finished] = np.minimum(min_costs[is_finished], reach + 1)
        ends[finished] = (
            text_starts[finished] + pos + costs[:, is_finished].argmin(axis=0) - reach
        )
        is_active = ~is_finished & (min_costs <= reach)
        active = active[is_active]
        costs = costs[:, is_active]
    return edits, ends


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table mapping alphanumeric code points to lowercase and others to a space."""
    chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalnum() else _SPACE for c in chars), np.uint32
    )
