"""Lookups that resolve to a value only when there is exactly one distinct candidate.

A candidates DataFrame has a key column and one struct column per lookup, with at most one non-null
struct per row. For each lookup, the result has `<lookup>_matches`, the number of distinct
candidates, and `<lookup>`, the candidate if there is exactly one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.operators.joins import join_fanout, join_splittable, union_all
from rosterfeed.operators.versions import top_n_per_key
from rosterfeed.sources.scratch import materialize


def resolve_lookups(candidates_df: DataFrame, key: str) -> DataFrame:
    """Resolve all lookups for every `key` in one pass."""
    lookups = [name for name in candidates_df.columns if name != key]
    return _merge_lookup_results(
        _add_match_counts(candidates_df.distinct(), lookups), key, lookups
    )


def resolve_lookups_via(
    bridge_df: DataFrame, candidates_df: DataFrame, key: str, join_key: str
) -> DataFrame:
    """Resolve the lookups for each `key` in `bridge_df` across all of its `join_key` values.

    Equivalent to `resolve_lookups` on the joined DataFrames, but avoids the row explosion from a
    `join_key` value with many keys and many candidates. Each key starts from the aggregated result
    of its `join_key` value with the most candidates, and adds only the candidates of its other
    values that this result does not include.
    """
    lookups = [name for name in candidates_df.columns if name != join_key]
    bridge_df, candidates_df = materialize(bridge_df.distinct()), materialize(
        candidates_df.distinct()
    )
    resolved_df = _merge_lookup_results(
        _add_match_counts(candidates_df, lookups), join_key, lookups
    )
    most_matches_first = [
        F.desc(sum(F.col(f"{name}_matches") for name in lookups)),
        F.asc(join_key),
    ]
    primary_df = materialize(
        top_n_per_key(
            join_splittable(bridge_df, resolved_df, [join_key]),
            [key],
            most_matches_first,
        )
    )

    with_primary_df = join_splittable(
        bridge_df, primary_df.select(key, F.col(join_key).alias("_lead")), [key]
    )
    packed_df = candidates_df.select(join_key, F.struct(*lookups).alias("_offer"))
    secondary_df = (
        join_fanout(
            with_primary_df.filter(F.col(join_key) != F.col("_lead")),
            packed_df,
            [join_key],
        )
        .drop(join_key)
        .distinct()
    )
    counted_df = packed_df.withColumnRenamed(join_key, "_lead")
    additional_df = join_splittable(
        secondary_df, counted_df, counted_df.columns, "left_anti"
    ).select(key, "_offer.*")
    return _merge_lookup_results(
        union_all([bridge_df, primary_df, _add_match_counts(additional_df, lookups)]),
        key,
        lookups,
    )


def find_ambiguous_matches(
    resolved_df: DataFrame, key: str, lookups: Sequence[str]
) -> DataFrame:
    """Return one row (`key`, `lookup`, `matches`) for each lookup with multiple candidates."""
    match_counts = [F.col(f"{name}_matches").alias(name) for name in lookups]
    return resolved_df.unpivot([key], match_counts, "lookup", "matches").filter(
        F.col("matches") > 1
    )


def _add_match_counts(candidates_df: DataFrame, lookups: Sequence[str]) -> DataFrame:
    match_counts = {
        f"{name}_matches": F.isnotnull(name).cast("long") for name in lookups
    }
    return candidates_df.withColumns(match_counts)


def _merge_lookup_results(
    results_df: DataFrame, key: str, lookups: Sequence[str]
) -> DataFrame:
    """Merge partial results per key. Their candidate sets must be disjoint."""
    match_counts = {
        name: F.coalesce(F.sum(f"{name}_matches"), F.lit(0)) for name in lookups
    }
    return results_df.groupBy(key).agg(
        *(count.alias(f"{name}_matches") for name, count in match_counts.items()),
        *(
            F.when(count == 1, F.first(name, True)).alias(name)
            for name, count in match_counts.items()
        ),
    )
