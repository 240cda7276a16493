"""Contact details for the student feed: latest email, phone numbers and mailing address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.contacts import format_phone
from rosterfeed.functions.ordering import (
    integer_desc_key,
    timestamp_desc_key,
    smallest_first,
)
from rosterfeed.operators.versions import pivot_top_row_per_role, top_n_per_key
from rosterfeed.sources.catalog import Sources

# Contact type codes for the admissions email, cell phone and mailing phone.
ADMISSIONS_EMAIL = "ADMS"
CELL_PHONE = "CEL"
MAILING_PHONE = "MA"

# Address types in priority order (local, mailing, permanent), and the default for a null street.
ADDRESS_TYPES = ("LL", "MA", "PM")
STREET_PLACEHOLDER = "No LL, MA, or PM address"

CONTACT_FIELDS = ["email_address", "phone_area", "phone_number"]
MAILING_COLUMNS = {
    "street_line1": "mailing_street1",
    "city": "mailing_city",
    "stat_code": "mailing_state",
    "zip": "mailing_zip",
}


def active_contacts(contacts: DataFrame) -> DataFrame:
    """Return active emails and phones with a unified `type_code` and inapplicable fields nulled."""
    is_email = F.col("kind") == "EMAIL"
    is_phone = F.col("kind") == "PHONE"
    is_active = (is_email & (F.col("status_ind") == "A")) | (
        is_phone & F.isnull("status_ind")
    )
    return contacts.filter(is_active).select(
        "pidm",
        "kind",
        F.when(is_email, F.col("emal_code"))
        .otherwise(F.col("tele_code"))
        .alias("type_code"),
        "activity_date",
        F.when(is_email, F.col("email_address")).alias("email_address"),
        F.when(is_phone, F.col("phone_area")).alias("phone_area"),
        F.when(is_phone, F.col("phone_number")).alias("phone_number"),
    )


def contact_rank() -> Column:
    """Return a contact sort key: null dates first, then newest, with ties to the smallest value."""
    return F.struct(
        timestamp_desc_key("activity_date"), *map(smallest_first, CONTACT_FIELDS)
    )


def feed_contacts(sources: Sources) -> DataFrame:
    """Return `active_contacts` for the contact types used in the feed."""
    is_feed_phone = F.col("tele_code").isin(CELL_PHONE, MAILING_PHONE)
    is_feed_contact = is_feed_phone | (F.col("emal_code") == ADMISSIONS_EMAIL)
    return active_contacts(sources.table("contacts", is_feed_contact))


def feed_addresses(sources: Sources) -> DataFrame:
    """Return active addresses that have a sequence number and a type in `ADDRESS_TYPES`."""
    is_feed_address = F.col("atyp_code").isin(*ADDRESS_TYPES) & F.isnotnull("seqno")
    return sources.table("addresses", is_feed_address).filter(F.isnull("status_ind"))


def current_addresses(sources: Sources) -> DataFrame:
    """Return the current address per person and type, ranked as in `with_mailing_address`."""
    addresses = sources.table("addresses").dropna(subset=["atyp_code", "seqno"])
    active_addresses = addresses.filter(F.isnull("status_ind"))
    order_by = [F.desc("seqno"), *map(F.asc_nulls_last, MAILING_COLUMNS)]
    key = ["pidm", "atyp_code"]
    return top_n_per_key(
        active_addresses.select(*key, "seqno", *MAILING_COLUMNS), key, order_by
    )


def with_latest_contacts(people: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add `secondary_email`, `cell_phone` and `phone` to a DataFrame with one row per `pidm`."""
    kind = F.col("kind")
    type_code = F.col("type_code")
    role_filters = {
        "admissions": (kind == "EMAIL") & (type_code == ADMISSIONS_EMAIL),
        "cell": (kind == "PHONE") & (type_code == CELL_PHONE),
        "mailing": (kind == "PHONE") & (type_code == MAILING_PHONE),
    }
    latest = pivot_top_row_per_role(
        contacts, ["pidm"], role_filters, contact_rank(), CONTACT_FIELDS
    )
    return people.join(latest, "pidm", "left").select(
        *people.columns,
        F.lower("admissions.email_address").alias("secondary_email"),
        format_phone(F.col("cell.phone_area"), F.col("cell.phone_number")).alias(
            "cell_phone"
        ),
        format_phone(F.col("mailing.phone_area"), F.col("mailing.phone_number")).alias(
            "phone"
        ),
    )


def with_mailing_address(
    people: DataFrame, addresses: DataFrame, no_street: str = STREET_PLACEHOLDER
) -> DataFrame:
    """Add the four mailing columns to a DataFrame with one row per `pidm`.

    The current address of each type is the one with the highest sequence number. Each field is
    coalesced across types independently; `types_used` counts the types that supplied a value.
    """
    current_by_type = pivot_top_row_per_role(
        addresses,
        ["pidm"],
        {code: F.col("atyp_code") == code for code in ADDRESS_TYPES},
        F.struct(integer_desc_key("seqno"), *map(smallest_first, MAILING_COLUMNS)),
        list(MAILING_COLUMNS),
    )
    mailing_values, source_types = [], []
    for field, output_name in MAILING_COLUMNS.items():
        candidates = {code: F.col(f"{code}.{field}") for code in ADDRESS_TYPES}
        mailing_values.append(F.coalesce(*candidates.values()).alias(output_name))
        source_types.append(
            F.coalesce(*(F.when(v.isNotNull(), code) for code, v in candidates.items()))
        )
    types_used = F.size(F.array_distinct(F.array_compact(F.array(*source_types))))
    return (
        people.join(current_by_type, "pidm", "left")
        .select(*people.columns, *mailing_values, types_used.alias("types_used"))
        .fillna({"mailing_street1": no_street})
    )


def preferred_emails(sources: Sources) -> DataFrame:
    """Return active preferred email addresses in lowercase."""
    is_preferred = (
        (F.col("kind") == "EMAIL")
        & (F.col("status_ind") == "A")
        & (F.col("preferred_ind") == "Y")
    )
    emails = sources.table("contacts", is_preferred)
    return emails.select("pidm", F.lower("email_address").alias("email"))
