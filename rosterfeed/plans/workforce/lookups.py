"""The five lookups that add contact details to the workforce roster.

Lookups are keyed by public ID, so they combine the records of everyone who currently shares an
ID. A lookup with multiple distinct candidates is ambiguous and leaves its columns null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.contacts import recode_foreign_state
from rosterfeed.functions.text import concat_non_null
from rosterfeed.operators.joins import semi_join, union_all
from rosterfeed.operators.lookups import resolve_lookups, resolve_lookups_via
from rosterfeed.plans.records import current_names
from rosterfeed.sources.catalog import Sources, per_person

CONTACT_LOOKUPS = ("email", "phone", "emergency")
ADDRESS_LOOKUPS = ("home", "work")
LOOKUPS = CONTACT_LOOKUPS + ADDRESS_LOOKUPS

# Address type codes for home and office addresses.
HOME, OFFICE = "MA", "EO"

# Up to this many IDs per person, it is cheapest to replicate the person's records for each ID.
MAX_IDS_PER_PERSON = 4


def current_id_mapping(sources: Sources) -> DataFrame:
    """Map each current public ID, as `student_id`, to the `pidm` of every person who has it."""
    return (
        current_names(sources)
        .select(F.col("public_id").alias("student_id"), "pidm")
        .dropna()
    )


def contact_lookup(sources: Sources) -> DataFrame:
    """Return the preferred email, home phone and emergency contact per ID, with match counts."""
    matched = _resolve_lookups(sources, {"contacts": _contact_candidates})
    return matched.select(
        "student_id", *_contact_columns(), *_match_count_columns(CONTACT_LOOKUPS)
    )


def address_lookup(sources: Sources) -> DataFrame:
    """Return the home and work address per ID, with match counts."""
    matched = _resolve_lookups(sources, {"addresses": _address_candidates})
    return matched.select(
        "student_id", *_address_columns(), *_match_count_columns(ADDRESS_LOOKUPS)
    )


def all_lookups(sources: Sources, requested_ids: DataFrame | None = None) -> DataFrame:
    """Resolve all five lookups in one pass, optionally only for the IDs in `requested_ids`."""
    matched = _resolve_lookups(
        sources,
        {"contacts": _contact_candidates, "addresses": _address_candidates},
        requested_ids,
    )
    return matched.select(
        "student_id",
        *_contact_columns(),
        *_address_columns(),
        *_match_count_columns(LOOKUPS),
    )


def _match_count_columns(lookups: tuple[str, ...]) -> list[str]:
    return [f"{name}_matches" for name in lookups]


def _resolve_lookups(
    sources: Sources,
    candidate_builders: Mapping[str, Callable[[Sources], DataFrame]],
    requested_ids: DataFrame | None = None,
) -> DataFrame:
    """Resolve the lookup candidates for each ID. `candidate_builders` is keyed by source table."""
    tables = ("person_names", *candidate_builders)
    id_mapping = current_id_mapping(sources)
    if requested_ids is not None:
        id_mapping = semi_join(id_mapping, requested_ids, ["student_id"])

    @per_person(*tables)
    def build_candidates_by_person(group_sources: Sources) -> DataFrame:
        return union_all(
            builder(group_sources) for builder in candidate_builders.values()
        )

    @per_person(*tables)
    def build_candidates_by_id(group_sources: Sources) -> DataFrame:
        group_ids = group_sources.placement.distinct(
            id_mapping.filter(group_sources.members), ["pidm"]
        )
        return union_all(
            group_sources.placement.left_join_many(
                group_ids, builder(group_sources), ["pidm"]
            ).drop("pidm")
            for builder in candidate_builders.values()
        )

    if sources.hot_people(tables) and _has_person_with_many_ids(id_mapping):
        return resolve_lookups_via(
            id_mapping, build_candidates_by_person(sources), "student_id", "pidm"
        )
    return resolve_lookups(build_candidates_by_id(sources), "student_id")


def _has_person_with_many_ids(id_mapping: DataFrame) -> bool:
    return (
        not id_mapping.groupBy("pidm")
        .count()
        .filter(F.col("count") > MAX_IDS_PER_PERSON)
        .isEmpty()
    )


def _contact_candidates(sources: Sources) -> DataFrame:
    """Return email, phone and emergency contact candidates, including inactive contacts.

    The primary phone filter runs after ranking, so a newer non-primary phone suppresses an older
    primary one.
    """
    is_email, is_phone, is_emergency = (
        F.col("kind") == kind for kind in ("EMAIL", "PHONE", "EMERGENCY")
    )
    candidates = sources.table(
        "contacts",
        (is_email & (F.col("preferred_ind") == "Y"))
        | (is_phone & (F.col("atyp_code") == HOME) & F.isnotnull("addr_seqno"))
        | (is_emergency & (F.col("priority") != "")),
    )
    # Rank phones by address sequence number and emergency contacts by priority; all emails tie.
    rank = F.struct(
        F.when(is_phone, F.col("addr_seqno")), F.when(is_emergency, F.col("priority"))
    )
    ranked = sources.placement.gather(candidates, ["pidm"]).withColumn("rank", rank)
    top_ranked = sources.placement.keep_max_rows(ranked, ["pidm", "kind"], "rank")
    phone_cols = ["phone_area", "phone_number"]
    return top_ranked.filter(~is_phone | (F.col("primary_ind") == "Y")).select(
        "pidm",
        F.when(is_email, F.struct("email_address")).alias("email"),
        F.when(is_phone, F.struct(*phone_cols)).alias("phone"),
        F.when(is_emergency, F.struct("last_name", "first_name", *phone_cols)).alias(
            "emergency"
        ),
    )


def _contact_columns() -> list[Column]:
    full_name = concat_non_null(
        "emergency.last_name", F.lit(", "), "emergency.first_name"
    )
    return [
        F.col("email.email_address").alias("primary_email"),
        concat_non_null("phone.phone_area", "phone.phone_number").alias(
            "perm_addr_phone"
        ),
        F.when(F.isnotnull("emergency"), full_name).alias("emer_addr_name"),
        concat_non_null("emergency.phone_area", "emergency.phone_number").alias(
            "emer_addr_phone"
        ),
    ]


def _address_candidates(sources: Sources) -> DataFrame:
    """Return each person's latest home and work addresses, if active.

    If the latest address of a type is inactive, there is no fallback to an older one.
    """
    address_type = F.col("atyp_code")
    placement = sources.placement
    addresses = placement.gather(
        sources.table("addresses", address_type.isin(HOME, OFFICE)), ["pidm"]
    )
    latest = placement.keep_max_rows(addresses, ["pidm", "atyp_code"], "seqno")
    state = recode_foreign_state(F.col("stat_code"), F.col("natn_code")).alias(
        "stat_code"
    )
    home = F.when(
        address_type == HOME,
        F.struct("street_line1", "street_line2", "city", state, "zip"),
    )
    work = F.when(
        address_type == OFFICE, F.struct("street_line1", "city", "stat_code", "zip")
    )
    active = latest.filter(F.isnull("status_ind"))
    return active.select("pidm", home.alias("home"), work.alias("work"))


def _address_columns() -> list[Column]:
    return [
        F.col("home.street_line1").alias("perm_addr_line1"),
        F.col("home.street_line2").alias("perm_addr_line2"),
        F.col("home.city").alias("perm_addr_city"),
        F.col("home.stat_code").alias("perm_addr_state"),
        F.col("home.zip").alias("perm_addr_postal"),
        F.col("work.street_line1").alias("bill_addr_line1"),
        F.col("work.city").alias("bill_addr_city"),
        F.col("work.stat_code").alias("bill_addr_state"),
        F.col("work.zip").alias("bill_addr_postal"),
    ]
