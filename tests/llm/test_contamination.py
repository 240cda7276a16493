"""Tests for benchmark decontamination. Items and documents are synthetic and deliberately corrupted."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rosterfeed.llm import contamination, queries
from rosterfeed.llm.contamination import QGramIndex, MatchRule, flag_contamination
from tests.llm.by_hand import substring_edit_distance
from tests.llm.samples import DOCUMENTS_SCHEMA, make_documents_df, generate_text
from tests.support import to_multiset, make_df, read_records, get_sample_data_path

ITEMS_SCHEMA = "item_id long, text string"
SMALL_MATCH_RULE = MatchRule(passage_chars=24, max_edits=3, step=5, q=4, min_chars=10)


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", text[pos] + "É"]) + text[pos + 1 :]
    return text


def reference_matches(items, text, rule):
    def normalize(raw):
        return " ".join(re.findall(r"[^\W_]+", raw.lower()))

    matches = {}
    for item_id, item in items:
        item = normalize(item)
        passages = [
            item[start : start + rule.passage_chars]
            for start in rule.passage_starts(len(item))
        ]
        edits = min(
            (substring_edit_distance(passage, normalize(text)) for passage in passages),
            default=None,
        )
        if passages and edits <= rule.edits(len(passages[0])):
            matches[item_id] = edits
    return matches


@pytest.mark.parametrize("hits_at_once", [1 << 21, 20])
def test_qgram_filter_matches_full_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(contamination, "HITS_AT_ONCE", hits_at_once)
    monkeypatch.setattr(contamination, "PASSAGES_PER_REGION", 3)
    rng = random.Random(hits_at_once)
    items = [
        *enumerate(generate_text(rng, num_words) for num_words in (1, 2, 3, 6, 12)),
        (9, "ab" * 15),
    ]
    texts = []
    for _ in range(80):
        excerpt = rng.choice(items[1:])[1][rng.choice([0, 0, 3]) :][:40].upper()
        context = [generate_text(rng, rng.randrange(3)) for _ in range(2)]
        texts.append(
            apply_random_edits(rng, excerpt, rng.randrange(7))
            .replace(" ", ",\n")
            .join(context)
        )
    actual = QGramIndex(items, SMALL_MATCH_RULE).matches(
        [text.encode() for text in texts]
    )
    expected = [reference_matches(items, text, SMALL_MATCH_RULE) for text in texts]
    assert [
        {item_id: edits for item_id, edits, *_ in matches} for matches in actual
    ] == expected
    assert 10 < sum(map(bool, expected)) < 70


@pytest.mark.parametrize("edits", [0, 3, 6, 7])
def test_finds_passage_at_any_item_offset(edits):
    # Take every 80-character window of a synthetic item and deliberately corrupt some letters.
    item = "".join(random.Random(3).choices("abcdefghijklmnopqrstuvwxyz", k=600))
    edit_positions = range(10, 10 + 10 * edits, 10)
    excerpts = [
        "".join(
            "0" if pos in edit_positions else letter
            for pos, letter in enumerate(item[start:][:80])
        )
        for start in range(len(item) - 79)
    ]
    actual = QGramIndex([(1, item)], MatchRule()).matches(
        [text.encode() for text in excerpts]
    )
    expected = [(1, edits)] if edits <= 6 else []
    assert [[match[:2] for match in matches] for matches in actual] == [expected] * len(
        excerpts
    )


def test_match_does_not_span_texts():
    item = b"abcdefghijklmnopqrstuvwx"
    assert QGramIndex([(1, item.decode())], SMALL_MATCH_RULE).matches(
        [item[:12], item[12:]]
    ) == [[], []]


@pytest.mark.parametrize("index_chars", [1_000_000, 200])
def test_handles_edge_case_rows_in_single_or_multiple_passes(spark, index_chars):
    rng = random.Random(5)
    item_a = generate_text(rng, 30)
    item_b = generate_text(rng, 30)
    long_text = generate_text(rng, 100_000)
    items_df = make_df(
        spark,
        ITEMS_SCHEMA,
        [(1, item_a), (1, item_a), (None, item_b), (3, None), (4, ""), (5, "ka")],
    )
    rows = [
        (1, f"{long_text} {item_a}"),
        (None, item_b),
        (None, item_b),
        (3, None),
        (4, ""),
        (5, long_text[:500]),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"matches": F.lit(0), "row": F.lit(0)}
    )
    flagged = flag_contamination(docs_df, items_df, index_chars=index_chars).collect()
    assert to_multiset(
        (row.doc_id, row.contaminated, row.row, *row.matches) for row in flagged
    ) == to_multiset(
        [(1, True, 0, (1, 0, len(long_text) + 1, len(long_text) + 1 + len(item_a)))]
        + [(None, True, 0, (None, 0, 0, len(item_b)))] * 2
        + [(doc_id, False, 0) for doc_id in (3, 4, 5)]
    )


def test_empty_benchmark_flags_nothing(spark):
    flagged_df = flag_contamination(
        make_documents_df(spark, ["text"]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert flagged_df.first() == (0, "text", False, [])


def test_flags_exactly_the_sample_documents_containing_an_item(spark):
    data_dir = get_sample_data_path("sf0.01")
    items = [item["text"] for item in read_records(data_dir, "benchmark")]
    expected = [
        (doc["doc_id"], any(item in doc["text"] for item in items))
        for doc in read_records(data_dir, "documents")
    ]
    flagged_df = queries.benchmark_contamination(spark, data_dir)
    assert to_multiset(flagged_df, "doc_id", "contaminated") == to_multiset(expected)
