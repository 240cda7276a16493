"""Source table filters and lookups shared by several jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.times import timestamp_literal, is_in_interval
from rosterfeed.sources.catalog import Sources

# Status codes for registrations that count as enrolled, and for an active student record.
LIVE_REGISTRATION_STATUSES = ("AU", "FL", "RE", "RW")
ACTIVE_STUDENT_STATUS = "AS"


def is_live_registration() -> Column:
    """Return a predicate that matches registrations with an enrolled status."""
    return F.col("rsts_code").isin(*LIVE_REGISTRATION_STATUSES)


def current_names(sources: Sources) -> DataFrame:
    """Return name rows that have not been superseded. A person may have none or several."""
    return sources.table("person_names").filter(F.isnull("change_ind"))


def sign_on_ids(sources: Sources) -> DataFrame:
    """Return `pidm` and `pers_net_id` for people with both a sign-on ID and a current name."""
    pidms_with_name = current_names(sources).select("pidm").distinct()
    ids = sources.table("persons").select("pidm", F.col("udc_id").alias("pers_net_id"))
    return ids.dropna().join(pidms_with_name, "pidm", "left_semi")


def organisations_at(sources: Sources, as_of: datetime) -> DataFrame:
    """Return organisation versions valid at `as_of`. Versions may overlap, so codes may repeat."""
    is_valid = is_in_interval(
        timestamp_literal(as_of), F.col("eff_date"), F.col("nchg_date")
    )
    return sources.codes("ORGN").filter(is_valid).withColumnRenamed("code", "orgn_code")
