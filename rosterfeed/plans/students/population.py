"""Student feed population: active students and their latest listed program."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.times import format_year
from rosterfeed.plans.records import ACTIVE_STUDENT_STATUS
from rosterfeed.sources.catalog import Sources, per_person

# The 56 programs included in the feed: a BS and a BA for each major, plus eight other programs.
BACHELOR_MAJORS = """
    ARET ESPT ECST EHIT ECHT ESIT EMIT ECCT LATT GERT MLST MLJT
    MLFT ESCT ENGT PEHT SOST ELET CHET JOUT LSCT MATT PHYT THET
""".split()
OTHER_PROGRAMS = (
    "BME-MUET LIC-MUIT BS-FRNT MA-COUT MA-SEDT LIC-ECTT LIC-ETTT LIC-STTT".split()
)
LISTED_PROGRAMS = (
    *(f"{degree}-{major}" for major in BACHELOR_MAJORS for degree in ("BS", "BA")),
    *OTHER_PROGRAMS,
)

# Status code for an active curriculum, and the placeholder for an unknown graduation year.
ACTIVE_CURRICULUM_STATUS = "ACTIVE"
GRAD_YEAR_PLACEHOLDER = "TBD"


def listed_curricula(
    sources: Sources, programs: Sequence[str] = LISTED_PROGRAMS
) -> DataFrame:
    """Return curricula in the given programs with a non-null `activity_day` and `seqno`."""
    return (
        sources.table("curricula", F.col("program_code").isin(*programs))
        .withColumn("activity_day", F.to_date("activity_date"))
        .dropna(subset=["activity_day", "seqno"])
    )


def curriculum_version(lexical: bool = False) -> Column:
    """Return a sort key that orders curricula by day, then by sequence number.

    Both are packed into one integer. With `lexical` they are concatenated as strings instead,
    matching legacy extracts, so sequence 9 sorts after sequence 10 on the same day.
    """
    if lexical:
        return F.concat(
            F.date_format("activity_day", "yyyy-MM-dd"), F.col("seqno").cast("string")
        )
    return F.unix_date("activity_day").cast("long") * (1 << 32) + F.col("seqno")


@per_person("curricula")
def latest_curriculum(
    sources: Sources, programs: Sequence[str] = LISTED_PROGRAMS, lexical: bool = False
) -> DataFrame:
    """Return the programs on each person's latest active curriculum version within `programs`.

    Newer rows that are inactive or in other programs do not supersede it. Rows tied on the
    latest version are kept regardless of their own status.
    """
    versions = listed_curricula(sources, programs).withColumn(
        "key", curriculum_version(lexical)
    )
    is_active = F.col("cact_code") == ACTIVE_CURRICULUM_STATUS
    latest_versions = sources.placement.keep_max_rows(
        versions, ["pidm"], "key", among=is_active
    )
    return latest_versions.select(
        "pidm", "program_code", "activity_day", "seqno"
    ).distinct()


@per_person("student_terms")
def active_students(sources: Sources, term: str) -> DataFrame:
    """Return students whose latest record from `term` onward is active, with graduation year.

    `term` is a lower bound, not an as-of date: students with only earlier records are excluded.
    """
    recent_records = sources.table("student_terms", F.col("term_code_eff") >= term)
    latest_records = sources.placement.keep_max_rows(
        recent_records, ["pidm"], "term_code_eff"
    )
    grad_year = format_year("exp_grad_date", GRAD_YEAR_PLACEHOLDER).alias("grad_year")
    active_records = latest_records.filter(F.col("stst_code") == ACTIVE_STUDENT_STATUS)
    return active_records.select("pidm", grad_year, "term_code_eff").distinct()
