"""Compression-based language identification.

Each language has a Zstandard dictionary made of raw sample text. A text compresses best with the
dictionary for its own language, because that dictionary contains its words and syllables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterfeed.llm.runtime import stage
from rosterfeed.llm.texts import annotate_texts

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 512
# Compress in frames of this size, or a long text would mostly match itself, not the dictionary.
FRAME_BYTES = 2_048
EXCERPT_BYTES = 256

_find_letter = regex.compile(LETTER_PATTERN).search
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS)
)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in descending order of frequency, with the raw dictionary content for each."""

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]

    def closest(self, text: bytes) -> tuple[str, float]:
        """Return the best-compressing language and its relative size saving over the runner-up."""
        decoded = text.decode(errors="replace")
        if not self.languages or not _find_letter(decoded):
            return UNDETERMINED, 0.0
        frames = list(_split_into_chunks(_extract_vocabulary(decoded), FRAME_BYTES))
        sizes = [
            sum(map(len, map(compressor.compress, frames)))
            for compressor in _build_compressors(self.dictionaries)
        ]
        best_size, *other_sizes = sorted(sizes)
        return self.languages[sizes.index(best_size)], (
            1 - best_size / other_sizes[0] if other_sizes else 1.0
        )


def train_language_model(
    docs: DataFrame,
    *,
    texts_per_language: int = 500,
    dictionary_bytes: int = 128 << 10,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Build a dictionary for each language from at most `texts_per_language` of its texts.

    Distinct texts are sampled by hash, then excerpts from across those texts are sampled by hash to
    fill `dictionary_bytes`. Rows with a null language or no letters are ignored. The model is
    broadcast, so more than `MAX_LANGUAGES` languages raise a `ValueError`.
    """
    texts = docs.select(
        F.col(language_column).alias("lang"), F.col(text_column).alias("text")
    )
    texts = texts.filter(F.isnotnull("lang") & F.col("text").rlike(LETTER_PATTERN))
    texts = texts.withColumn("draw", F.xxhash64("text"))
    text_hashes = stage(texts.select("lang", "draw").distinct())
    language_counts = (
        text_hashes.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    languages = tuple(row.lang for row in language_counts.take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"'{language_column}' holds more than {MAX_LANGUAGES} languages"
        )

    sample = texts.join(
        F.broadcast(_sample_by_hash(text_hashes, texts_per_language)), ["lang", "draw"]
    )
    excerpts = annotate_texts(
        sample.distinct(), "text", _extract_excerpts, "excerpts array<binary>"
    )
    excerpts = excerpts.select("lang", F.explode_outer("excerpts").alias("excerpt"))
    sampled_excerpts = _sample_by_hash(
        excerpts.withColumn("draw", F.xxhash64("excerpt")),
        dictionary_bytes // EXCERPT_BYTES,
    )
    excerpts_by_lang = dict(
        sampled_excerpts.groupBy("lang")
        .agg(F.sort_array(F.collect_list("excerpt")))
        .collect()
    )
    return LanguageModel(
        languages, tuple(b"".join(excerpts_by_lang[lang]) for lang in languages)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_margin: float = 0.02,
    text_column: str = "text",
) -> DataFrame:
    """Add a `language` column, predicted from each row's full text only.

    `closest` is the language that compresses the text best, with ties going to the more frequent
    language. `margin` is the fraction of bytes (0 to 1) saved relative to the runner-up. Below
    `min_margin`, the prediction is rejected and `language` is "und". If the text is null or has no
    letters, or the model has no languages, `closest` and `language` are "und" and `margin` is 0.
    Existing columns with these three names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predictions = annotate_texts(
        docs,
        text_column,
        lambda batch: [broadcast_model.value.closest(text) for text in batch],
        "closest string, margin double",
    )
    accepted_language = F.when(F.col("margin") >= min_margin, F.col("closest"))
    return predictions.withColumn("language", accepted_language.otherwise(UNDETERMINED))


def _sample_by_hash(rows: DataFrame, count: int) -> DataFrame:
    """Keep the `count` rows with the lowest hashes for each language.

    Spark also applies this limit before the shuffle, so a dominant language does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        rows.withColumn("place", row_number)
        .filter(F.col("place") <= count)
        .drop("place")
    )


def _extract_vocabulary(text: str) -> bytes:
    """Return distinct lowercase words. Repeats and punctuation do not help identify a language."""
    words = text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
    return b" ".join([b"", *dict.fromkeys(words), b""])


def _split_into_chunks(content: bytes, size: int) -> Iterator[bytes]:
    return (content[start : start + size] for start in range(0, len(content), size))


def _extract_excerpts(texts: list[bytes]) -> list[tuple]:
    vocabularies = (
        _extract_vocabulary(text.decode(errors="replace")) for text in texts
    )
    return [
        (list(_split_into_chunks(vocabulary, EXCERPT_BYTES)),)
        for vocabulary in vocabularies
    ]


@lru_cache(maxsize=1)
def _build_compressors(
    dictionaries: tuple[bytes, ...],
) -> list[zstandard.ZstdCompressor]:
    compressors = []
    for content in dictionaries:
        params = zstandard.ZstdCompressionParameters.from_level(
            5, source_size=FRAME_BYTES, dict_size=len(content), min_match=4
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(zstandard.ZstdCompressor(dict_data=dictionary))
    return compressors
