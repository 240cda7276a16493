"""Link person records by public id, sign-on id and e-mail address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterfeed.functions.text import normalize_text
from rosterfeed.operators.graph import connected_components
from rosterfeed.operators.joins import join_splittable, union_all
from rosterfeed.operators.versions import top_n_per_key
from rosterfeed.plans.records import current_names
from rosterfeed.sources.catalog import Sources

# A value shared by more people than this is treated as a placeholder, not an identifier.
MAX_PEOPLE_PER_ID = 10


def to_attribute_rows(df: DataFrame, attribute_type: str, value: Column) -> DataFrame:
    """Return the non-null values of one attribute type as (`pidm`, `sort`, `value`) rows."""
    return df.select(
        "pidm", F.lit(attribute_type).alias("sort"), value.alias("value")
    ).dropna()


def issued_ids(sources: Sources) -> DataFrame:
    """Return all current and former public ids and all sign-on ids as attribute rows."""
    public_ids = to_attribute_rows(
        sources.table("person_names"), "public_id", F.col("public_id")
    )
    return public_ids.unionByName(
        to_attribute_rows(sources.table("persons"), "udc_id", F.col("udc_id"))
    )


def former_id_crosswalk(sources: Sources) -> DataFrame:
    """Map every public id ever issued to its holder's current ids, where that is unambiguous.

    Current holders of an id take precedence over former holders.
    """
    current = F.col("current")
    is_current = F.bool_or(current)
    holder_count = F.when(is_current, F.count_if(current)).otherwise(F.count("*"))
    unique_holder = F.when(holder_count == 1, F.max_by("pidm", current))
    ids = (
        sources.table("person_names")
        .dropna(subset=["public_id"])
        .groupBy("public_id", "pidm")
        .agg(F.bool_or(F.isnull("change_ind")).alias("current"))
        .groupBy("public_id")
        .agg(
            is_current.alias("is_current"),
            holder_count.alias("holders"),
            unique_holder.alias("pidm"),
        )
    )
    unique_id = F.when(F.min("public_id") == F.max("public_id"), F.min("public_id"))
    people = (
        current_names(sources)
        .groupBy("pidm")
        .agg(unique_id.alias("current_id"))
        .join(sources.table("persons").select("pidm", "udc_id"), "pidm", "left")
    )
    crosswalk = join_splittable(ids, people, ["pidm"], "left")
    return crosswalk.select(*ids.columns, "current_id", "udc_id")


def cluster_identities(
    sources: Sources, max_people_per_id: int = MAX_PEOPLE_PER_ID
) -> DataFrame:
    """Cluster people into connected components over shared identifiers.

    The cluster id is the smallest `pidm` in the component.
    """
    emails = sources.table("contacts", F.col("kind") == "EMAIL")
    identifiers = issued_ids(sources).unionByName(
        to_attribute_rows(emails, "email", normalize_text("email_address"))
    )
    # One holder over the limit is enough to detect a placeholder, so skip the rest.
    holders = top_n_per_key(
        identifiers.distinct(),
        ["sort", "value"],
        [F.asc("pidm")],
        max_people_per_id + 1,
    )
    id_window = Window.partitionBy("sort", "value")
    min_pidm = F.when(
        F.count("*").over(id_window) <= max_people_per_id, F.min("pidm").over(id_window)
    )
    components = connected_components(
        holders.withColumn("first", min_pidm), "pidm", "first"
    )

    cluster_sizes = components.groupBy("component").agg(
        (F.count("*") + 1).alias("size")
    )
    clustered = join_splittable(components, cluster_sizes, ["component"]).unionByName(
        cluster_sizes.withColumn("node", F.col("component"))
    )
    tables = ("persons", "person_names", "contacts")
    people = union_all(sources.raw(name).select("pidm") for name in tables).distinct()
    return people.join(
        clustered.withColumnRenamed("node", "pidm"), "pidm", "left"
    ).select(
        "pidm",
        F.coalesce("component", "pidm").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
