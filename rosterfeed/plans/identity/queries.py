"""Entry points for running identity queries on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterfeed.plans.identity import duplicates, identifiers, matching
from rosterfeed.sources.catalog import Sources


def former_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every public id ever issued to its holder's current ids."""
    return identifiers.former_id_crosswalk(Sources.from_folder(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster person records that are transitively linked by shared ids or e-mail addresses."""
    return identifiers.cluster_identities(Sources.from_folder(spark, data_dir))


def duplicate_person_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record pairs with the same birth date and equal or similar names."""
    return duplicates.find_duplicate_candidates(Sources.from_folder(spark, data_dir))


def duplicate_person_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record pairs ranked by predicted match probability."""
    return matching.rank_duplicates(Sources.from_folder(spark, data_dir)).pairs
