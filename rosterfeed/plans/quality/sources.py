"""Data quality checks for source table issues that drop, duplicate or misattribute feed rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.times import whole_seconds_between
from rosterfeed.operators.frequent import frequent_values
from rosterfeed.operators.joins import union_all
from rosterfeed.plans.records import current_names
from rosterfeed.plans.workforce.assignments import JOB_KEY
from rosterfeed.sources.catalog import Sources, per_person
from rosterfeed.sources.schemas import PERSON_DETAIL_TABLES

# Maps each coded (table, column) to the `kind` it references in `code_values`.
CODED_COLUMNS = {
    ("persons", "ethn_code"): "ETHN",
    ("curricula", "program_code"): "PROGRAM",
    ("jobs", "orgn_code_ts"): "ORGN",
}

# Columns that, together with `pidm`, identify a record version in each history table.
VERSION_COLUMNS = {
    "jobs": ["posn", "suff", "effective_date"],
    "job_contracts": ["posn", "suff"],
    "student_terms": ["term_code_eff"],
    "curricula": ["seqno"],
    "addresses": ["atyp_code", "seqno"],
}

# Event time column per table, as opposed to `activity_date`, which is when the row was recorded.
EVENT_TIME_COLUMNS = {"jobs": "effective_date", "registrations": "rsts_date"}
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 5000

# Minimum share of a field's rows at which a single value is flagged as a placeholder.
MIN_PLACEHOLDER_SHARE = 0.005


def count_orphan_keys(sources: Sources) -> DataFrame:
    """Count the orphan rows and distinct orphan keys for each foreign key relationship."""
    code_refs = {
        f"{table}.{column}": sources.table(table).select(
            F.lit(kind).alias("kind"), F.col(column).alias("code")
        )
        for (table, column), kind in CODED_COLUMNS.items()
    }
    person_refs = {
        f"{table}.pidm": sources.table(table) for table in PERSON_DETAIL_TABLES
    }
    persons = sources.table("persons")
    foreign_keys = [
        (person_refs, persons, ["pidm"]),
        ({"persons.pidm": persons}, current_names(sources), ["pidm"]),
        (code_refs, sources.table("code_values"), ["kind", "code"]),
        (
            {"jobs.contract": sources.table("jobs")},
            sources.table("job_contracts"),
            JOB_KEY,
        ),
    ]
    check_names = [name for children, _, _ in foreign_keys for name in children]
    all_checks = sources.spark.range(1).select(
        F.explode(F.lit(check_names)).alias("check_name")
    )
    row_count = F.coalesce("count", F.lit(0))
    is_orphan = F.col("orphan")
    return (
        union_all([all_checks, *(_join_parent_keys(*fk) for fk in foreign_keys)])
        .groupBy("check_name")
        .agg(
            F.sum(row_count).alias("checked_rows"),
            F.sum(F.when(is_orphan, row_count).otherwise(0)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def _join_parent_keys(
    children: Mapping[str, DataFrame], parent: DataFrame, key: list[str]
) -> DataFrame:
    """Flag orphans per check and distinct key, aggregating first so a hot key is joined once."""
    child_keys = union_all(
        df.select(F.lit(name).alias("check_name"), *key)
        for name, df in children.items()
    )
    parent_keys = parent.select(*key).distinct().withColumn("known", F.lit(True))
    key_counts = child_keys.dropna().groupBy("check_name", *key).count()
    return key_counts.join(parent_keys, key, "left").select(
        "check_name", "count", F.isnull("known").alias("orphan")
    )


def find_version_conflicts(sources: Sources) -> DataFrame:
    """Count the record versions that have conflicting rows, per history table and person."""
    return union_all(
        _find_table_conflicts(sources, *item) for item in VERSION_COLUMNS.items()
    )


@per_person(*VERSION_COLUMNS)
def _find_table_conflicts(
    sources: Sources, table: str, version: list[str]
) -> DataFrame:
    placement = sources.placement
    key = ["pidm", *version]
    df = sources.table(table).drop("activity_date").dropna(subset=version)
    # Put the key columns first so the deduplication and both aggregations share one sort.
    df = df.select(*key, *df.drop(*key).columns)
    deduplicated = placement.distinct(df, ["pidm"], sources.raw(table).count())
    version_counts = placement.aggregate(deduplicated, key, forms=F.count("*"))
    person_counts = placement.aggregate(
        version_counts,
        ["pidm"],
        versions=F.count("*"),
        conflicts=F.count_if(F.col("forms") > 1),
        most_forms=F.max("forms"),
    )
    return person_counts.filter(F.col("conflicts") > 0).select(
        F.lit(table).alias("table_name"), "*"
    )


def recording_delay_percentiles(sources: Sources) -> DataFrame:
    """Return approximate percentiles of the delay from event time to recording, in seconds."""
    delays = union_all(
        sources.raw(table)
        .dropna(subset=[event_column, "activity_date"])
        .select(
            F.lit(table).alias("table_name"),
            F.year(event_column).alias("event_year"),
            whole_seconds_between(F.col(event_column), F.col("activity_date")).alias(
                "delay"
            ),
        )
        for table, event_column in EVENT_TIME_COLUMNS.items()
    )
    percentiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return delays.groupBy("table_name", "event_year").agg(
        F.count("*").alias("row_count"),
        *(percentiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)),
    )


def find_placeholder_values(
    sources: Sources, min_share: float = MIN_PLACEHOLDER_SHARE
) -> DataFrame:
    """Find implausibly frequent values: shared accounts, dummy contacts, streets, birth dates."""
    fields = {
        ("registrations", "pidm"): F.col("pidm").cast("string"),
        ("contacts", "email_address"): F.col("email_address"),
        ("contacts", "phone_number"): F.col("phone_number"),
        ("addresses", "street_line1"): F.col("street_line1"),
        ("persons", "birth_date"): F.to_date("birth_date").cast("string"),
    }
    values = union_all(
        sources.table(table).select(
            F.lit(f"{table}.{column}").alias("field_name"),
            value_expr.alias("field_value"),
        )
        for (table, column), value_expr in fields.items()
    )
    frequent = frequent_values(values.dropna(), "field_name", "field_value", min_share)
    return frequent.withColumnRenamed("value_rows", "estimated_rows")
