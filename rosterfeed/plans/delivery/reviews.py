"""Audits for both feeds: reconciliation against loaded records and detection of stale members."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.text import null_if_empty
from rosterfeed.operators.joins import union_all
from rosterfeed.plans.records import is_live_registration
from rosterfeed.plans.students.roster import student_population
from rosterfeed.plans.workforce.diagnostics import exclusion_reasons
from rosterfeed.plans.workforce.members import ACTIVE_EMPLOYEE_STATUS
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.feeds import MAX_LINE_BYTES, FeedLayout, line_bytes


def reconcile(
    sent_df: DataFrame, loaded_df: DataFrame, layout: FeedLayout, sign_on_col: str
) -> DataFrame:
    """Compare the lines expected from `sent_df` with the records in `loaded_df` per sign-on ID.

    The outcome is `missing` if no records were loaded, and otherwise `partial`, `surplus` or
    `complete`. Rows without an ID form one group.
    """
    sign_on_id = null_if_empty(
        F.trim(sign_on_col) if layout.trim else sign_on_col
    ).alias("sign_on_id")
    lines_df = sent_df.groupBy(sign_on_id, layout.render().alias("line")).count()
    counts = {
        "roster_rows": F.coalesce(F.sum("count"), F.lit(0)),
        "lines_due": F.count("line"),
        "lines_set_aside": F.count_if(line_bytes(F.col("line")) > MAX_LINE_BYTES),
        "records_loaded": F.count_if(F.isnull("line")),
    }
    loaded_count = F.col("records_loaded")
    expected_count = F.col("lines_due")
    outcome = (
        F.when(loaded_count == 0, "missing")
        .when(loaded_count < expected_count, "partial")
        .when(loaded_count > expected_count, "surplus")
        .otherwise("complete")
    )
    grouped = union_all([lines_df, loaded_df.select(sign_on_id)]).groupBy("sign_on_id")
    return grouped.agg(
        *(count.alias(name) for name, count in counts.items())
    ).withColumn("outcome", outcome)


def find_stale_members(sources: Sources, as_of: datetime, term: str) -> DataFrame:
    """Find workforce members who are not active, and students not registered in `term` or later."""
    workforce_df = exclusion_reasons(sources, as_of).filter(
        F.col("reason") == "included"
    )
    members_by_feed = {
        "workforce": workforce_df,
        "student": student_population(sources, term),
    }
    members_df = (
        union_all(
            df.select("pidm", F.lit(name).alias("feed"))
            for name, df in members_by_feed.items()
        )
        .groupBy("pidm")
        .agg(F.collect_set("feed").alias("feeds"))
    )
    registrations_df = (
        sources.table("registrations", is_live_registration())
        .select("pidm", "term_code")
        .distinct()
    )
    last_terms_df = registrations_df.groupBy("pidm").agg(
        F.max("term_code").alias("last_live_term")
    )
    statuses_df = sources.table("persons").select("pidm", "empl_status")
    is_eligible = F.when(
        F.col("feed") == "student", F.col("last_live_term") >= term
    ).otherwise(F.col("empl_status") == ACTIVE_EMPLOYEE_STATUS)
    return (
        members_df.join(last_terms_df, "pidm", "left")
        .join(statuses_df, "pidm", "left")
        .select(
            F.explode("feeds").alias("feed"),
            "pidm",
            "empl_status",
            "last_live_term",
            (F.size("feeds") > 1).alias("in_other_feed"),
        )
        .filter(~is_eligible.eqNullSafe(True))
    )
