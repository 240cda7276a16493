"""Maintain each person's latest contacts from a stream of `contacts` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterfeed.functions.contacts import format_phone
from rosterfeed.functions.text import empty_as_null
from rosterfeed.plans.students.contacts import (
    CONTACT_FIELDS,
    active_contacts,
    contact_rank,
)
from rosterfeed.sources.tables import StoredTable
from rosterfeed.streaming.runner import Schedule, start

CONTACT_KEY = ["pidm", "kind", "type_code"]


def maintain_latest_contacts(
    contacts_df: DataFrame, table: StoredTable, config: Schedule
) -> StreamingQuery:
    """Upsert each person's latest active email and phone of every type into `table`."""
    latest_df = (
        active_contacts(empty_as_null(contacts_df))
        .dropna(subset=CONTACT_KEY)
        .groupBy(*CONTACT_KEY)
        .agg(
            F.min_by(F.struct("activity_date", *CONTACT_FIELDS), contact_rank()).alias(
                "best"
            )
        )
    )
    phone = format_phone(F.col("best.phone_area"), F.col("best.phone_number"))
    value = F.when(F.col("kind") == "EMAIL", F.lower("best.email_address")).otherwise(
        phone
    )
    updates_df = latest_df.select(
        *CONTACT_KEY, value.alias("contact_value"), "best.activity_date"
    )
    return start(
        updates_df, lambda batch_df, _: table.upsert(batch_df, CONTACT_KEY), config
    )
