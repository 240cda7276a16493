"""An exact edit-distance self-join that avoids comparing all pairs within a block.

Each text gets signatures such that any two texts within the maximum distance share at least one.
Joining on signature produces candidate pairs, which are then verified by Levenshtein distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfeed.operators.joins import join_splittable, repartition_for_fanout
from rosterfeed.sources.scratch import materialize

# Length above which segment signatures replace deletion signatures. Deletion variants are selective
# but grow polynomially with length; segments are few, but selective only for long texts.
LONG_TEXT_THRESHOLD = 16


def find_similar_text_pairs(
    df: DataFrame, block_keys: Sequence[str], text_col: str, max_distance: int
) -> DataFrame:
    """Find pairs of distinct texts in the same block that are at most `max_distance` edits apart.

    Returns one row per pair with the blocking keys, `text_a` < `text_b`, and their `distance`.
    """
    texts_df = df.select(*block_keys, text_col).distinct()
    block_stats_df = texts_df.groupBy(*block_keys).agg(
        F.count("*").alias("texts"),
        F.min(text_col).alias("text_a"),
        F.max(text_col).alias("text_b"),
    )
    # Blocks with one text have no pairs, and blocks with two already form a candidate pair.
    blocks_df = materialize(block_stats_df.filter(F.col("texts") > 1))
    large_block_texts_df = join_splittable(
        texts_df, blocks_df.filter(F.col("texts") > 2), block_keys, "left_semi"
    )
    direct_pairs_df = blocks_df.filter(F.col("texts") == 2).drop("texts")
    candidates_df = direct_pairs_df.unionByName(
        _find_candidate_pairs(large_block_texts_df, block_keys, text_col, max_distance)
    )
    distances_df = candidates_df.withColumn(
        "distance", F.levenshtein("text_a", "text_b", max_distance)
    )
    return distances_df.filter(F.col("distance") >= 0).distinct()


def _find_candidate_pairs(
    texts_df: DataFrame, block_keys: Sequence[str], text_col: str, max_distance: int
) -> DataFrame:
    # The input is already partitioned by these columns; hashing them keeps Spark from optimizing
    # away the repartition.
    signatures_df = (
        repartition_for_fanout(texts_df, [F.xxhash64(*block_keys, text_col)])
        .withColumn(
            "signature", F.explode(build_signatures(F.col(text_col), max_distance))
        )
        .withColumn("signature", F.xxhash64("signature", *block_keys))
    )
    left, right = (
        signatures_df.withColumnRenamed(text_col, name) for name in ("text_a", "text_b")
    )
    # Spark's size estimate ignores the explode, so force a sort-merge join to prevent a broadcast.
    pairs_df = left.join(right.hint("merge"), ["signature", *block_keys])
    return pairs_df.filter(F.col("text_a") < F.col("text_b")).drop("signature")


def build_signatures(text: Column, max_distance: int) -> Column:
    """Build hashes such that any two texts within `max_distance` edits share at least one.

    The shorter text of a pair determines the scheme, so texts near the length threshold need both.
    """
    length = F.length(text)
    empty_array = F.array().cast("array<bigint>")
    deletion_hashes = F.when(
        length <= LONG_TEXT_THRESHOLD + max_distance,
        _deletion_signatures(text, max_distance),
    ).otherwise(empty_array)
    segment_hashes = F.when(
        length > LONG_TEXT_THRESHOLD, _segment_signatures(text, max_distance)
    ).otherwise(empty_array)
    return F.concat(deletion_hashes, segment_hashes)


def _deletion_signatures(text: Column, max_distance: int) -> Column:
    """Hash every variant with up to `max_distance` characters deleted; similar texts share one."""

    def delete_at_most_one_char(variant: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(variant) + 1),
            lambda position: F.overlay(variant, F.lit(""), position, 1),
        )

    variants = F.array(text)
    for _ in range(max_distance):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, delete_at_most_one_char))
        )
    return F.transform(variants, lambda variant: F.xxhash64(variant))


def _segment_signatures(text: Column, max_distance: int) -> Column:
    """Hash the text's segments at every offset within `max_distance` of their position.

    By the pigeonhole principle, if the shorter text of a similar pair is split into
    `max_distance + 1` segments, at least one appears unchanged, possibly shifted, in the other.
    """
    num_segments = max_distance + 1

    def hash_segments(shorter_length: Column) -> Column:
        def hash_shifted_segment(segment_index: Column) -> Column:
            start = (shorter_length * segment_index / num_segments).cast("int")
            width = (shorter_length * (segment_index + 1) / num_segments).cast(
                "int"
            ) - start
            return F.transform(
                F.sequence(
                    F.greatest(start - max_distance, F.lit(0)), start + max_distance
                ),
                lambda offset: F.xxhash64(
                    shorter_length, segment_index, F.substring(text, offset + 1, width)
                ),
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.lit(max_distance)), hash_shifted_segment)
        )

    candidate_lengths = F.sequence(F.length(text) - max_distance, F.length(text))
    return F.array_distinct(F.flatten(F.transform(candidate_lengths, hash_segments)))
