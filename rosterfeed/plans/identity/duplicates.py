"""Duplicate person detection by exact birth date and fuzzy name matching."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.text import normalize_text
from rosterfeed.operators.joins import join_fanout, join_splittable
from rosterfeed.operators.similarity import find_similar_text_pairs
from rosterfeed.plans.records import current_names
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.scratch import materialize

# Sentinel value entered when the birth date is unknown.
PLACEHOLDER_BIRTH_DAY = date(1901, 1, 1)
MAX_NAME_DISTANCE = 2

_IDENTITY_COLUMNS = ["birth_day", "first", "last"]


def birth_day() -> Column:
    """Return the birth date, or null if it is missing or the placeholder."""
    return F.nullif(
        F.to_date("birth_date"), F.lit(str(PLACEHOLDER_BIRTH_DAY)).cast("date")
    )


def find_duplicate_candidates(
    sources: Sources, max_distance: int = MAX_NAME_DISTANCE
) -> DataFrame:
    """Find pairs with the same birth date, one name equal and the other within `max_distance`.

    Distinct names are matched first, and only the matches are expanded into pairs of people, so
    the cost scales with the output size rather than with the size of a birth date or name group.
    """
    records = materialize(_identity_records(sources))
    duplicate_identities = (
        records.groupBy(*_IDENTITY_COLUMNS).count().filter(F.col("count") > 1)
    )
    identity = F.struct(*_IDENTITY_COLUMNS)
    exact_matches = duplicate_identities.select(
        identity.alias("a"), identity.alias("b"), F.lit(0).alias("distance")
    )
    matches = materialize(
        _similar_identity_pairs(records, max_distance).unionByName(exact_matches)
    )

    left_matches = join_splittable(_select_pair_side(records, "a"), matches, ["a"])
    pairs = join_fanout(left_matches, _select_pair_side(records, "b"), ["b"])
    left_pidm = F.col("holder_a")
    right_pidm = F.col("holder_b")
    return (
        pairs.filter(
            F.when(F.col("distance") == 0, left_pidm < right_pidm).otherwise(
                left_pidm != right_pidm
            )
        )
        .groupBy(
            F.least(left_pidm, right_pidm).alias("pidm_a"),
            F.greatest(left_pidm, right_pidm).alias("pidm_b"),
            F.col("a.birth_day").alias("birth_day"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def _identity_records(sources: Sources) -> DataFrame:
    names = current_names(sources).select(
        "pidm",
        normalize_text("first_name").alias("first"),
        normalize_text("last_name").alias("last"),
    )
    birth_dates = sources.table("persons").select(
        "pidm", birth_day().alias("birth_day")
    )
    return join_splittable(names.distinct().dropna(), birth_dates.dropna(), ["pidm"])


def _select_pair_side(records: DataFrame, side: str) -> DataFrame:
    return records.select(
        F.struct(*_IDENTITY_COLUMNS).alias(side), F.col("pidm").alias(f"holder_{side}")
    )


def _similar_identity_pairs(records: DataFrame, max_distance: int) -> DataFrame:
    """Return pairs `a`, `b` of (birth date, first, last) that differ slightly in one name."""
    stacked_names = records.selectExpr(
        "birth_day",
        "stack(2, true, last, first, false, first, last) AS (in_first, fixed, varied)",
    )
    similar_pairs = find_similar_text_pairs(
        stacked_names, ["birth_day", "in_first", "fixed"], "varied", max_distance
    )

    def build_identity(varied_col: str) -> Column:
        first_name_varies = F.col("in_first")
        fixed_name = F.col("fixed")
        return F.struct(
            "birth_day",
            F.when(first_name_varies, F.col(varied_col))
            .otherwise(fixed_name)
            .alias("first"),
            F.when(first_name_varies, fixed_name)
            .otherwise(F.col(varied_col))
            .alias("last"),
        )

    return similar_pairs.select(
        build_identity("text_a").alias("a"),
        build_identity("text_b").alias("b"),
        "distance",
    )
