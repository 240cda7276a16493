"""Tests for word- and byte-level deduplication of synthetic texts, checked against sets of all windows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterfeed.llm.shards import ShardedCorpus
from rosterfeed.llm.substrings import remove_repeated_passages
from rosterfeed.llm.suffixes import remove_repeated_bytes
from tests.llm.by_hand import (
    WORD_PATTERN,
    mark_repeated_windows,
    find_marked_spans,
    drop_marked_items,
)
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    generate_sequences_with_repeats,
    generate_text,
)
from tests.support import (
    to_multiset,
    get_final_plan,
    make_df,
    count_shuffled_rows,
    settings,
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the task size so that even small corpora span multiple tasks and buckets."""
    monkeypatch.setattr("rosterfeed.llm.shards.DOCUMENTS_PER_TASK", 50)


@pytest.mark.parametrize(
    ("window", "crowded_hits"), [(20, 2_000), (20, 3), (5, 6), (1, 100)]
)
def test_word_dedup_matches_reference(spark, window, crowded_hits):
    rng = random.Random(window + crowded_hits)
    sequences = generate_sequences_with_repeats(
        rng, ["a", "A", "é\xa0", "b.", "\x1c"], 150, 3 * window
    )
    texts = [
        "".join(rng.choice([" ", "\n", "\t "]) + word for word in sequence)
        for sequence in sequences
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, texts),
        window_words=window,
        shard_bytes=2_000,
        crowded_hits=crowded_hits,
    )
    masks = mark_repeated_windows(map(tuple, sequences), window)
    for row, words, mask in zip(
        sorted(deduped_df.collect()), sequences, masks, strict=True
    ):
        assert (row.n_words, row.n_removed, row.repeats) == (
            len(words),
            sum(mask),
            find_marked_spans(mask),
        )
        assert WORD_PATTERN.findall(row.text) == drop_marked_items(words, mask)
        assert any(mask) or row.text == texts[row.doc_id]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1], ids=["one shard", "a shard each"])
def test_removes_shared_suffix_only_if_it_fills_a_window(spark, shard_bytes):
    words = [f"w{i}" for i in range(30)]
    texts = [
        " ".join(sequence)
        for sequence in (words, ["short", *words[-19:]], ["whole", *words[-20:]])
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        deduped_df = remove_repeated_passages(
            make_documents_df(spark, texts), shard_bytes=shard_bytes
        )
    expected = [(0, texts[0], 0), (1, texts[1], 0), (2, "whole ", 20)]
    assert to_multiset(deduped_df, "doc_id", "text", "n_removed") == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("length", "letters"), [(100, "abcdé \0"), (37, "ab"), (3, "abcdefgh€")]
)
def test_byte_dedup_matches_reference(spark, length, letters):
    texts = [
        "".join(chars)
        for chars in generate_sequences_with_repeats(
            random.Random(length), letters, 150, 4 * length
        )
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        docs_df = make_documents_df(spark, texts)
        deduped_rows = sorted(
            remove_repeated_bytes(
                docs_df, min_bytes=length, shard_bytes=5_000
            ).collect()
        )
    contents = [text.encode() for text in texts]
    for row, content, mask in zip(
        deduped_rows, contents, mark_repeated_windows(contents, length), strict=True
    ):
        assert (row.n_bytes, row.n_removed, row.spans) == (
            len(content),
            sum(mask),
            find_marked_spans(mask),
        )
        assert row.kept == bytes(drop_marked_items(content, mask))


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_shuffles_only_removal_spans_and_leaves_no_tables(spark, remove):
    tables_before = spark.catalog.listTables()
    docs_df = make_documents_df(
        spark, [generate_text(random.Random(i % 5), 100) for i in range(20)]
    )
    assert get_final_plan(remove(docs_df, shard_bytes=2_000)).count("Exchange ") == 1
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize("shard_bytes", [1 << 20, 1], ids=["one shard", "a shard each"])
def test_merges_spans_of_long_passage_before_shuffle(spark, shard_bytes):
    text = " ".join(f"w{i}" for i in range(4_000))
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, [text, text]), shard_bytes=shard_bytes
    )
    shuffled_before = count_shuffled_rows(spark)
    assert to_multiset(deduped_df, "doc_id", "n_removed") == to_multiset(
        [(0, 0), (1, 4_000)]
    )
    assert count_shuffled_rows(spark) - shuffled_before < 40


def test_rare_frequent_and_hot_blocks_merge_into_one_span(spark):
    words = [f"w{i}" for i in range(400)]
    sequences = [words, *(words[start:] for start in range(3, 380, 7))]
    docs_df = make_documents_df(spark, [" ".join(sequence) for sequence in sequences])
    deduped_rows = sorted(
        remove_repeated_passages(docs_df, shard_bytes=1_000, crowded_hits=48).collect()
    )
    assert [row.repeats for row in deduped_rows] == [
        [],
        *([(0, len(sequence))] for sequence in sequences[1:]),
    ]


@pytest.mark.parametrize("crowded_hits", [2_000, 20])
def test_hash_collisions_do_not_affect_results(spark, monkeypatch, crowded_hits):
    monkeypatch.setattr("rosterfeed.llm.substrings._KEY", np.uint8)
    sequences = generate_sequences_with_repeats(
        random.Random(crowded_hits), ["a", "b", "c", "d"], 150, 60
    )
    docs_df = make_documents_df(spark, [" ".join(sequence) for sequence in sequences])
    deduped_df = remove_repeated_passages(
        docs_df, shard_bytes=2_000, crowded_hits=crowded_hits
    )
    expected = [
        find_marked_spans(mask)
        for mask in mark_repeated_windows(map(tuple, sequences), 20)
    ]
    assert [row.repeats for row in sorted(deduped_df.collect())] == expected


def test_partition_count_scales_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr("rosterfeed.llm.shards.BYTES_PER_TASK", 2_000)
    for num_docs, num_partitions in ((40, 2), (200, 10)):
        corpus = ShardedCorpus.lay_out(
            make_documents_df(spark, ["x" * 100] * num_docs), "doc_id", "text", 1_000
        )
        assert (
            corpus.texts.groupBy("shard").count().rdd.getNumPartitions()
            == num_partitions
        )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (None, None), (1, "")]], ids=["none", "blank"]
)
def test_corpus_without_words_is_unchanged(spark, rows):
    deduped_df = remove_repeated_passages(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert to_multiset(
        deduped_df, "doc_id", "text", "n_words", "n_removed"
    ) == to_multiset((*r, 0, 0) for r in rows)


@pytest.fixture
def odd_rows(spark):
    """Edge cases: three copies of a long text (first occurrence under id 2), plus null and blank texts."""
    long_text = generate_text(random.Random(1), 40_000)
    rows = [
        (None, long_text),
        (2, long_text),
        (2, long_text),
        (-1, None),
        (3, ""),
        (3, " "),
    ]
    conflicting_cols = {
        name: F.lit("own") for name in ("n_removed", "shard", "row", "result")
    }
    return (
        make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(conflicting_cols),
        long_text,
    )


def test_word_dedup_handles_edge_case_rows(odd_rows):
    docs_df, long_text = odd_rows
    deduped_df = remove_repeated_passages(docs_df, shard_bytes=1_000)
    assert deduped_df.columns == [*docs_df.columns, "n_words", "repeats"]
    duplicates = [(None, "", 40_000), (2, "", 40_000)]
    expected = [*duplicates, (2, long_text, 0), (-1, None, 0), (3, "", 0), (3, " ", 0)]
    assert to_multiset(deduped_df, *docs_df.columns) == to_multiset(
        (*row, "own", "own", "own") for row in expected
    )


def test_byte_dedup_handles_edge_case_rows(odd_rows):
    docs_df, long_text = odd_rows
    deduped_df = remove_repeated_bytes(docs_df, shard_bytes=1_000)
    duplicates = [(None, b"", len(long_text)), (2, b"", len(long_text))]
    expected = [
        *duplicates,
        (2, long_text.encode(), 0),
        (-1, b"", 0),
        (3, b"", 0),
        (3, b" ", 0),
    ]
    assert to_multiset(deduped_df, "doc_id", "kept", "n_removed", "row") == to_multiset(
        (*r, "own") for r in expected
    )
