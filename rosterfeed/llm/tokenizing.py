"""Encode whole texts as token ids using a tokenizer definition from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rosterfeed.llm.arrays import to_binary_array

TOKEN_ID_BYTES = 4
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 48

# The character that represents a space in byte-level vocabularies.
_BYTE_LEVEL_SPACE = "Ġ"


def serialize_token_ids(*ids: int) -> bytes:
    """Pack token ids into their storage format, little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class CachingEncoder:
    """Tokenizer wrapper that produces identical ids but caches them per word."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the serialized token ids of each UTF-8 text, without adding special tokens."""
        if not self._by_word:
            return self._ask(texts)
        words, word_offsets = _pretokenize(texts)
        words = words.dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._recall(unique_words), pa.binary()).take(words.indices)
        ids_per_text = pc.binary_join(
            pa.ListArray.from_arrays(word_offsets, ids), b""
        ).to_pylist()
        # Added tokens are matched before pre-tokenization, so texts with one are encoded whole.
        return [
            (
                self._ask([text])[0]
                if any(token in text for token in self._added)
                else text_ids
            )
            for text, text_ids in zip(texts, ids_per_text)
        ]

    def _recall(self, words: list[bytes]) -> list[bytes]:
        ids = list(map(self._known.get, words))
        if len(self._known) > MAX_CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            self._known = dict(islice(self._known.items(), MAX_CACHED_WORDS // 2))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for index, word_ids in zip(
            cache_misses, self._ask_words([words[index] for index in cache_misses])
        ):
            ids[index] = word_ids
            if len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                self._known[words[index]] = word_ids
        return ids

    def _ask_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words; those of only ASCII letters skip pre-tokenization and go to the model."""
        alpha_mask = [word.removeprefix(b" ").isalpha() for word in words]
        fallback_ids = iter(
            self._ask(
                [word for word, is_alpha in zip(words, alpha_mask) if not is_alpha]
            )
        )
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: bytes) -> bytes:
            return serialize_token_ids(
                *[
                    token.id
                    for token in tokenize(word.decode().replace(" ", _BYTE_LEVEL_SPACE))
                ]
            )

        return [
            encode_word(word) if is_alpha else next(fallback_ids)
            for word, is_alpha in zip(words, alpha_mask)
        ]

    def _ask(self, texts: list[bytes], batch_size: int = 1_000) -> list[bytes]:
        ids = []
        for start in range(0, len(texts), batch_size):
            decoded = [
                text.decode(errors="replace")
                for text in texts[start : start + batch_size]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            ids.extend(serialize_token_ids(*encoding.ids) for encoding in encodings)
        return ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return the Python worker's shared encoder, so its cache is reused across tasks."""
    return CachingEncoder(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the standard byte-level regex is used, with no normalizer or prefix space."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )


def _pretokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, and return it with the list offsets of the texts.

    Splits only where the surrounding ASCII characters guarantee that the byte-level regex splits
    too: between a letter and a following non-letter, before a whitespace run, before the run's
    last character, and after that character if it is a line feed.
    """
    content = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_visible = (content > ord(" ")) & (content <= ord("~"))
    is_letter = ((content | 0x20) >= ord("a")) & ((content | 0x20) <= ord("z"))
    is_line_feed = content == ord("\n")
    is_whitespace = is_line_feed | (content == ord(" "))
    next_visible = np.append(is_visible, False)
    next_visible[text_offsets] = False

    is_boundary = np.append(is_whitespace & next_visible[1:], False)
    is_boundary[1:-1] |= is_visible[:-1] & is_whitespace[1:]
    is_boundary[1:-1] |= is_visible[1:] & (
        is_line_feed[:-1] | (is_letter[:-1] & ~is_letter[1:])
    )
    is_boundary[text_offsets] = True
    word_starts = np.flatnonzero(is_boundary[:-1])
    return to_binary_array(content, word_starts), np.searchsorted(
        word_starts, text_offsets
    ).astype(np.int32)
