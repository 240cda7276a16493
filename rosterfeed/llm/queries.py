"""Full-table queries for each corpus operator, exposed as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfeed.llm import neighbours, packing, warc
from rosterfeed.llm.contamination import flag_contamination
from rosterfeed.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from rosterfeed.llm.licenses import scan_licenses
from rosterfeed.llm.quality import score_quality, train_classifier
from rosterfeed.llm.simhash import find_near_duplicate_groups
from rosterfeed.llm.substrings import remove_repeated_passages
from rosterfeed.llm.suffixes import remove_repeated_bytes
from rosterfeed.sources.scratch import new_scratch_path

NUM_FOLDS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"
END_TOKEN_ID = 1
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20
RELAXATION = 2.0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, or null if its id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def build_document_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and chunk documents, adding an `ids_crc32` checksum of each chunk's token ids.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.chunk_documents(docs, tokenizer_path, END_TOKEN_ID).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on non-holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs, train_classifier(docs, read_training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read their capture metadata back."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.list_captures(warc.read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
        "error",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and output hash."""
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir)).fillna(
        {"text": ""}
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's placement."""
    chunks_df = build_document_pieces(_read_texts(spark, data_dir), tokenizer_dir)
    metadata_df = chunks_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    )
    return packing.pack_pieces(metadata_df)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal stats and output hash."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document declares using standard license wording."""
    return scan_licenses(_read_texts(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and list the matching benchmark items."""
    flagged_df = flag_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged_df.select(
        "doc_id", "contaminated", F.size("matches").alias("n_items"), "matches"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    queries_df = vectors_df.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    index = neighbours.build_index(vectors_df)
    return neighbours.search(index, queries_df, NUM_NEIGHBOURS, relaxation=RELAXATION)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and margin, flagging low-margin predictions as rejected."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("closest").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("language") == UNDETERMINED).alias("rejected"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
