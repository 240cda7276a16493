"""Tests for tokenization and sequence packing on synthetic texts."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterfeed.llm import queries
from rosterfeed.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    pack_pieces,
)
from rosterfeed.llm.tokenizing import CachingEncoder, serialize_token_ids
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_text
from tests.support import to_multiset, make_df, get_sample_data_path

FRAGMENTS = [*"  a1'é.\n\t\x1c\x85\xa0\u3000漢😀", "'s", "word", "<|endoftext|>"]


def get_vocabulary_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name):
    tokenizer_json = Path(get_vocabulary_path(name)).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = CachingEncoder(tokenizer_json)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_same_token_ids(texts):
        expected_ids = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode([text.encode() for text in texts]) == [
            serialize_token_ids(*ids) for ids in expected_ids
        ]

    assert_same_token_ids()


@settings(deadline=None)
@given(st.lists(st.integers(1, 16)), st.integers(16, 40))
def test_best_fit_assigns_each_piece_to_fullest_bin_with_room(lengths, capacity):
    used_by_bin = {}
    for length, (bin_id, offset) in zip(
        lengths, pack_best_fit(lengths, capacity), strict=True
    ):
        candidate_offsets = [
            used for used in used_by_bin.values() if used + length <= capacity
        ]
        assert offset == used_by_bin.get(bin_id, 0) == max(candidate_offsets, default=0)
        used_by_bin[bin_id] = offset + length


def test_packs_every_token_exactly_once_for_edge_case_documents(spark):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    rows = [(n, generate_text(rng, rng.randrange(30))) for n in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (None, "no id"),
        rows[5],
        (62, generate_text(rng, 5_000)),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumn("length", F.lit("own"))
    pieces_df = chunk_documents(docs_df, get_vocabulary_path(), end_id=1, capacity=48)
    packed_df = pack_pieces(
        pieces_df.withColumn("offset", F.lit("own")), capacity=48, pool_pieces=150
    )

    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        starts = range(0, len(ids), 48)
        expected += [
            (doc_id, start, len(ids), serialize_token_ids(*ids[start : start + 48]))
            for start in starts
        ]
    assert to_multiset(
        packed_df, "doc_id", "start", "doc_tokens", "token_ids"
    ) == to_multiset(expected)

    tokens_by_sequence = {}
    for piece in packed_df.orderBy("offset").collect():
        prefix = tokens_by_sequence.get(piece.sequence_id, b"")
        assert 4 * piece.offset == len(prefix) and piece.offset + piece.length <= 48
        tokens_by_sequence[piece.sequence_id] = prefix + piece.token_ids
    for sequence in assemble_sequences(packed_df, pad_id=7, capacity=48).collect():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 48 - sequence.n_tokens
        assert (
            sequence.token_ids
            == tokens_by_sequence.pop(sequence.sequence_id)
            + serialize_token_ids(7) * padding
        )
    assert not tokens_by_sequence


def test_packing_efficiency_on_sample_data(spark):
    pieces_df = queries.packed_pieces(spark, get_sample_data_path("sf0.01"))
    num_tokens, num_sequences = pieces_df.agg(
        F.sum("length"), F.count_distinct("sequence_id")
    ).first()
    assert 0.99 < num_tokens / (2_048 * num_sequences) <= 1
