"""Select the people and assignments included in the workforce feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.operators.joins import priority_union
from rosterfeed.operators.versions import top_n_per_key
from rosterfeed.plans.records import current_names, is_live_registration
from rosterfeed.plans.workforce.assignments import (
    PRIMARY,
    DEFAULT_JOB_RULES,
    JobRules,
    open_assignments,
)
from rosterfeed.sources.catalog import Sources, per_person
from rosterfeed.sources.scratch import materialize

# Fallback for ranking student records with a null term, and the status code for active employees.
DEFAULT_TERM = "190010"
ACTIVE_EMPLOYEE_STATUS = "A"


def registered_college(sources: Sources, term: str) -> DataFrame:
    """Return the college on the latest student record of anyone registered in `term` or later."""
    registrations = sources.table(
        "registrations", is_live_registration() & (F.col("term_code") >= term)
    )
    student_records = sources.table("student_terms").select(
        "pidm",
        F.coalesce("term_code_eff", F.lit(DEFAULT_TERM)).alias("ranked_term"),
        F.col("coll_code_1").alias("college"),
    )
    latest = top_n_per_key(
        student_records, ["pidm"], [F.desc("ranked_term"), F.asc_nulls_last("college")]
    )
    return latest.join(registrations.select("pidm").distinct(), "pidm", "left_semi")


def workforce_members(
    sources: Sources, as_of: datetime, term: str, rules: JobRules = DEFAULT_JOB_RULES
) -> DataFrame:
    """Return all primary assignments, plus secondary ones for sign-on IDs with no primary one.

    Rows are deduplicated, but a person with multiple titles or current names has multiple rows.
    """
    assignments = materialize(
        _assignments_with_person_details(sources, as_of, term, rules)
    )
    is_primary = F.col("contract_type") == PRIMARY
    selected = priority_union(
        assignments.filter(is_primary), assignments.filter(~is_primary), "pers_net_id"
    )
    return selected.drop("contract_type").distinct()


@per_person("jobs", "job_contracts", "person_names")
def _assignments_with_person_details(
    sources: Sources, as_of: datetime, term: str, rules: JobRules
) -> DataFrame:
    """Join person details to each open assignment.

    Without a current name, the `persons` record is ignored: `pers_net_id` is null and `hr_code`
    is "N".
    """
    placement = sources.placement
    assignments = open_assignments(sources, as_of, rules).select(
        "pidm", "contract_type", "title", "department"
    )
    names = current_names(sources).select(
        "pidm", "public_id", "first_name", "mi", "last_name", F.lit(True).alias("named")
    )
    persons = sources.table("persons").select("pidm", "udc_id", "empl_status")
    enriched = placement.join(
        placement.distinct(assignments, ["pidm"]), persons, ["pidm"], "left"
    )
    enriched = placement.join(
        enriched, registered_college(sources, term), ["pidm"], "left"
    )
    is_active_employee = F.col("named") & (
        F.col("empl_status") == ACTIVE_EMPLOYEE_STATUS
    )
    return placement.left_join_many(enriched, names, ["pidm"]).select(
        "contract_type",
        F.when(F.col("named"), F.col("udc_id")).alias("pers_net_id"),
        "last_name",
        F.col("first_name").alias("given_name"),
        F.coalesce("mi", F.lit(" ")).alias("middle_name"),
        "title",
        "department",
        F.col("public_id").alias("student_id"),
        "college",
        F.when(is_active_employee, "Y").otherwise("N").alias("hr_code"),
    )
