"""Naive reference implementations of the corpus operators, used as test oracles."""

import itertools
import math
import re

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def mark_repeated_windows(sequences, window_size):
    """Return a mask per sequence marking items in any window that already occurred in scan order."""
    seen, masks = set(), []
    for items in sequences:
        mask = [False] * len(items)
        for start in range(len(items) - window_size + 1):
            if (key := items[start : start + window_size]) in seen:
                mask[start : start + window_size] = [True] * window_size
            seen.add(key)
        masks.append(mask)
    return masks


def find_marked_spans(mask):
    boundaries = [
        0,
        *itertools.accumulate(len(list(run)) for _, run in itertools.groupby(mask)),
    ]
    return [
        (start, end) for start, end in itertools.pairwise(boundaries) if mask[start]
    ]


def drop_marked_items(items, mask):
    return [item for item, is_marked in zip(items, mask) if not is_marked]


def simhash(text, shingle_size=4):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    prev_row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        row = [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row)


def find_nearest_neighbours(vectors, queries, k):
    """Return brute-force top-k rows of (query id, rank, id, inner product) from lists of (id, vector)."""

    def filter_valid(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id is not None
            and any(vector or [])
            and all(value is not None and math.isfinite(value) for value in vector)
        ]

    def inner_product(a, b):
        total = 0.0
        for x, y in zip(a, b):
            total += x * y
        return total

    results, candidates = [], filter_valid(vectors)
    for query_id, query in filter_valid(queries):
        scored = sorted(
            (-inner_product(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results
