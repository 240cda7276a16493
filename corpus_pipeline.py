"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `labels` and `benchmark` tables,
and processes the full output of the previous stage. All but the last preserve the input columns.
Every stage handles null or duplicate IDs, null or empty text, extra columns and empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfeed import build_session
from rosterfeed.llm.contamination import flag_contamination
from rosterfeed.llm.packing import pack_pieces
from rosterfeed.llm.quality import score_quality, train_classifier
from rosterfeed.llm.queries import (
    build_document_pieces,
    read_table,
    read_training_labels,
)
from rosterfeed.llm.runtime import stage
from rosterfeed.llm.simhash import drop_near_duplicates
from rosterfeed.llm.substrings import remove_repeated_passages
from rosterfeed.sources.scratch import scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop the documents it rejects.

    If there are no labelled documents to train on, all documents are kept.
    """
    model = train_classifier(docs, read_training_labels(spark, sf_dir))
    return (
        score_quality(_pack_row_into_struct(docs), model)
        .filter("predicted = 1")
        .select("document.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster.

    Documents with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, recompute `n_chars` and drop documents with every word removed."""
    deduped_df = remove_repeated_passages(_pack_row_into_struct(docs, without="text"))
    is_unchanged = F.col("n_removed") == 0
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
            F.length("text")
        )
        document = document.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(*(document[name].alias(name) for name in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    flagged_df = flag_contamination(
        _pack_row_into_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a packed sequence."""
    return pack_pieces(build_document_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


def _pack_row_into_struct(docs: DataFrame, without: str | None = None) -> DataFrame:
    """Select `doc_id`, `text` and the original row as a `document` struct.

    Nesting the row prevents name collisions with columns added by an operator.
    """
    row_struct = F.struct("*").dropFields(without) if without else F.struct("*")
    return docs.select("doc_id", "text", row_struct.alias("document"))


if __name__ == "__main__":
    main()
