"""Build the workforce roster by joining members to their contact details."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rosterfeed.operators.joins import join_splittable
from rosterfeed.operators.lookups import find_ambiguous_matches
from rosterfeed.plans.workforce.assignments import DEFAULT_JOB_RULES, JobRules
from rosterfeed.plans.workforce.lookups import LOOKUPS, all_lookups
from rosterfeed.plans.workforce.members import workforce_members
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.scratch import materialize

# Roster columns, in feed output order.
ROSTER_COLUMNS = (
    "pers_net_id",
    "last_name",
    "given_name",
    "middle_name",
    "primary_email",
    "title",
    "department",
    "student_id",
    "perm_addr_line1",
    "perm_addr_line2",
    "perm_addr_city",
    "perm_addr_state",
    "perm_addr_postal",
    "perm_addr_phone",
    "bill_addr_line1",
    "bill_addr_city",
    "bill_addr_state",
    "bill_addr_postal",
    "emer_addr_name",
    "emer_addr_phone",
    "college",
    "hr_code",
)


def workforce_roster(
    sources: Sources, as_of: datetime, term: str, rules: JobRules = DEFAULT_JOB_RULES
) -> DataFrame:
    """Return one row per member. Lookups never add or drop rows; ambiguous ones yield nulls."""
    members_df = _build_members(sources, as_of, term, rules)
    return _join_lookups(members_df, all_lookups(sources, members_df))


def roster_and_conflicts(
    sources: Sources, as_of: datetime, term: str, rules: JobRules = DEFAULT_JOB_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return the roster and its ambiguous lookups (`student_id`, `lookup`, `matches`)."""
    members_df = _build_members(sources, as_of, term, rules)
    lookups_df = materialize(all_lookups(sources, members_df))
    return _join_lookups(members_df, lookups_df), find_ambiguous_matches(
        lookups_df, "student_id", LOOKUPS
    )


def _build_members(
    sources: Sources, as_of: datetime, term: str, rules: JobRules
) -> DataFrame:
    """Return the members, already materialized. Samples all inputs for hot keys in one job."""
    sources.hot_people(
        ("jobs", "job_contracts", "person_names", "contacts", "addresses")
    )
    return workforce_members(sources, as_of, term, rules)


def _join_lookups(members_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    return join_splittable(members_df, lookups_df, ["student_id"], "left").select(
        *ROSTER_COLUMNS
    )
