"""Detect license notices in text using only built-in Spark functions.

Texts are split into overlapping windows twice the length of the target notices. MinHash LSH finds
candidate notices for each window, which are then verified by exact shingle containment. Shingles
that appear in no notice cannot affect containment, so they are dropped before MinHashing and
shuffling. This leaves most windows empty and makes the rest more similar to their notices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterfeed.llm.license_notices import STANDARD_NOTICES, Notice
from rosterfeed.llm.runtime import stage

MAX_CATALOGUE_CHARS = 1_000_000


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = STANDARD_NOTICES,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    rows_per_band: int = 2,
    miss_probability: float = 0.001,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document id and detected `license`.

    Words are lowercased runs of letters and digits. A notice matches if a single window contains at
    least `min_containment` of its shingles; a notice shorter than a shingle must appear in full.
    The band count keeps the chance of missing such a window at or below `miss_probability`. A match
    is suppressed if a better match for another license covers most of its matched shingles, as
    happens with the headers of related licenses.

    Each row has the best `containment`, the corresponding `notice`, and `word`, the zero-based word
    position of its first shingle in the text. Null and empty texts produce no matches. Rows with
    the same id, including null, are scanned separately and reported together. Other columns are
    ignored. The notices are broadcast, so exceeding `MAX_CATALOGUE_CHARS` raises a `ValueError`.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    catalogue = _build_catalogue(docs.sparkSession, notices, shingle_words)
    min_matches = F.ceil(F.round(F.size("shingles") * min_containment, 9))
    num_bands = required_band_count(
        F.size("shingles"),
        min_matches,
        F.col("stride"),
        rows_per_band,
        miss_probability,
    )
    window_spec = Window.partitionBy("width", "stride")
    catalogue = stage(
        catalogue.withColumns(
            {
                "fewest": F.min(min_matches).over(window_spec),
                "bands": F.max(num_bands).over(window_spec),
            }
        )
    )

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    windows = _windows(texts, catalogue).filter(F.size("shingles") >= F.col("fewest"))
    notice_bands = _explode_minhash_bands(catalogue, rows_per_band).select(
        "band", "license", "notice", F.col("shingles").alias("wanted")
    )
    band_matches = _explode_minhash_bands(windows, rows_per_band).join(
        F.broadcast(notice_bands), "band"
    )
    candidates = band_matches.select(
        "id", "places", "license", "notice", "wanted"
    ).distinct()

    shared_shingles = F.array_intersect("wanted", "places.shingle")
    matched_positions = F.filter(
        "places", lambda position: F.array_contains("wanted", position["shingle"])
    )
    matches = candidates.select(
        "id",
        "license",
        "notice",
        shared_shingles.alias("shared"),
        (F.size(shared_shingles) / F.size("wanted")).alias("containment"),
        F.array_min(matched_positions)["word"].alias("word"),
    ).filter(F.col("containment") >= min_containment)
    return _best_match_per_license(matches).withColumnRenamed("id", id_column)


def required_band_count(
    num_shingles: Column,
    min_matches: Column,
    stride: Column,
    rows_per_band: int,
    miss_probability: float,
) -> Column:
    """Return the band count for the worst case: a full window matching only `min_matches` shingles.

    With Jaccard similarity `j`, all `b` bands of `r` rows miss with probability (1 - j^r)^b.
    """
    similarity = min_matches / (2 * stride + num_shingles - min_matches)
    return F.ceil(
        math.log(miss_probability) / F.log1p(-F.pow(similarity, rows_per_band))
    )


def _tokenize_words(text_column: str) -> Column:
    """Split text into words, using a generator so Spark splits once rather than per reference."""
    return F.explode(
        F.array(F.array_remove(F.split(F.lower(text_column), r"[^a-z\p{L}\p{N}]+"), ""))
    )


def _hash_shingle(start: Column, width: Column | int) -> Column:
    return F.xxhash64(F.slice("words", start + 1, width))


def _build_catalogue(
    spark: SparkSession, notices: Sequence[Notice], shingle_words: int
) -> DataFrame:
    """Return each notice's `shingles`, shingle `width`, and the window `stride` needed to fit it.

    The stride is a power of two, with 25% headroom over the length of the notice.
    """
    if not notices or not all(any(map(str.isalnum, notice.text)) for notice in notices):
        raise ValueError("there must be notices, and each needs a word")
    if sum(len(notice.text) for notice in notices) > MAX_CATALOGUE_CHARS:
        raise ValueError(f"the notices hold more than {MAX_CATALOGUE_CHARS} characters")
    notice_structs = F.arrays_zip(*(F.lit(list(values)) for values in zip(*notices)))
    df = spark.range(1).select(F.inline(notice_structs)).toDF("license", "notice")
    df = df.withColumn("words", _tokenize_words("notice"))
    df = df.withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("width"))
    shingles = F.transform(starts, lambda start: _hash_shingle(start, F.col("width")))
    stride = F.pow(2, F.ceil(F.log2(F.size(starts) * 1.25))).cast("int")
    return df.withColumns({"shingles": F.array_distinct(shingles), "stride": stride})


def _windows(texts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return windows containing notice shingles, with those `shingles` and positions (`places`)."""
    min_width = catalogue.agg(F.min("width")).first()[0]
    starts = F.sequence(F.lit(0), F.size("words") - min_width)
    prefix_hashes = catalogue.select(
        F.explode(F.transform(starts, lambda start: _hash_shingle(start, min_width)))
    )
    prefix_hashes = [row[0] for row in prefix_hashes.distinct().collect()]
    widths = [row.width for row in catalogue.select("width").distinct().collect()]

    def build_shingles_at(start: Column) -> Column:
        hashes = F.array_distinct(
            F.array(*(_hash_shingle(start, width) for width in widths))
        )
        return F.struct(start.alias("word"), hashes.alias("shingles"))

    candidate_starts = F.filter(
        starts, lambda start: _hash_shingle(start, min_width).isin(prefix_hashes)
    )
    shingle_positions = (
        texts.select(
            "id",
            F.xxhash64("text").alias("version"),
            _tokenize_words("text").alias("words"),
        )
        .filter(F.size("words") >= min_width)
        .select(
            "id", "version", F.inline(F.transform(candidate_starts, build_shingles_at))
        )
        .select("id", "version", "word", F.explode_outer("shingles").alias("shingle"))
    )
    config_columns = ["width", "stride", "fewest", "bands"]
    notice_shingles = catalogue.select(
        *config_columns, F.explode("shingles").alias("shingle")
    ).distinct()
    last_window = F.floor(F.col("word") / F.col("stride"))
    return (
        shingle_positions.join(F.broadcast(notice_shingles), "shingle")
        .withColumn("window", F.explode(F.array(last_window - 1, last_window)))
        .groupBy("id", "version", *config_columns, "window")
        .agg(F.sort_array(F.collect_set(F.struct("word", "shingle"))).alias("places"))
        .withColumn("shingles", F.array_distinct("places.shingle"))
    )


def _explode_minhash_bands(shingle_sets: DataFrame, rows_per_band: int) -> DataFrame:
    """Return one row per `band` of the MinHash signature of each set of `shingles`."""
    exploded = shingle_sets.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.col("bands")))
    )

    def compute_minhash(row: int) -> Column:
        return F.array_min(
            F.transform(
                "shingles", lambda shingle: F.xxhash64(shingle, "band", F.lit(row))
            )
        )

    minhashes = map(compute_minhash, range(rows_per_band))
    return exploded.withColumn(
        "band", F.xxhash64("width", "stride", "band", *minhashes)
    )


def _best_match_per_license(matches: DataFrame) -> DataFrame:
    """Keep the best match per id and license, unless another license's match supersedes it.

    Matches are reduced to one per license before `collect_list` to keep the arrays small.
    """
    match = F.struct(
        "containment",
        F.size("shared").alias("evidence"),
        (-F.col("word")).alias("earliness"),
        "license",
        "notice",
        "shared",
    )
    best_matches = matches.groupBy("id", "license").agg(F.max(match).alias("match"))
    best_matches = best_matches.withColumn(
        "rivals", F.collect_list("match").over(Window.partitionBy("id"))
    )
    current = F.col("match")

    def supersedes_current(other: Column) -> Column:
        overlap = F.size(F.array_intersect(current["shared"], other["shared"]))
        return (other["containment"] > current["containment"]) & (
            2 * overlap > current["evidence"]
        )

    return best_matches.filter(~F.exists("rivals", supersedes_current)).select(
        "id",
        "license",
        "match.containment",
        "match.notice",
        (-current["earliness"]).alias("word"),
    )
