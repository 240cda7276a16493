"""Streaming queries over the `jobs` source table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterfeed.errors import TableError
from rosterfeed.functions.text import empty_as_null
from rosterfeed.functions.times import timestamp_literal
from rosterfeed.operators.joins import join_splittable, semi_join, build_pushdown_filter
from rosterfeed.operators.placement import PartitionStrategy, run_per_key
from rosterfeed.plans.defaults import create_scratch_table
from rosterfeed.plans.history.organisations import department_periods, with_department
from rosterfeed.plans.records import sign_on_ids
from rosterfeed.plans.steps import format_as_of_label
from rosterfeed.plans.workforce.assignments import (
    JOB_KEY,
    JOB_VERSION_COLUMNS,
    DEFAULT_JOB_RULES,
    JobRules,
)
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.scratch import materialize
from rosterfeed.sources.tables import Batch, StoredTable
from rosterfeed.streaming.runner import Schedule, deduplicate_stream, start

JOB_CHANGE_COLUMNS = [
    *JOB_KEY,
    "effective_date",
    "job_status",
    "job_desc",
    "orgn_code_ts",
    "activity_date",
]


def maintain_job_snapshot(
    jobs_df: DataFrame, table: StoredTable, as_of: datetime, config: Schedule
) -> StreamingQuery:
    """Upsert each job's version effective at `as_of`; read the result with `read_job_snapshot`.

    Versions that fail the job rules are also stored, so a late-arriving older row cannot reactivate
    the job. Versions after `as_of` are dropped, so a table is valid for a single as-of time.
    """
    label = format_as_of_label(as_of)
    effective_df = empty_as_null(
        jobs_df.filter(F.col("effective_date") <= timestamp_literal(as_of))
    )
    versions_df = effective_df.dropna(subset=JOB_KEY).select(*JOB_VERSION_COLUMNS)
    table.create(versions_df.schema, label)
    if table.label() != label:
        raise TableError(f"'{table.path}' is kept {table.label()}, not {label}")

    def get_latest_versions(df: DataFrame, strategy: PartitionStrategy) -> DataFrame:
        return strategy.keep_max_rows(df, JOB_KEY, "effective_date").distinct()

    def upsert_batch(batch_df: DataFrame, _: Batch) -> None:
        pruned_df = table.read().filter(build_pushdown_filter(batch_df, "pidm"))
        existing_df = materialize(semi_join(pruned_df, batch_df, JOB_KEY))
        table.upsert(
            run_per_key(batch_df.unionByName(existing_df), "pidm", get_latest_versions),
            JOB_KEY,
        )

    return start(versions_df, upsert_batch, config)


def read_job_snapshot(
    table: StoredTable, rules: JobRules = DEFAULT_JOB_RULES
) -> DataFrame:
    """Return the jobs that satisfy `rules` from a table written by `maintain_job_snapshot`."""
    return table.read().filter(rules.accepts())


def send_job_changes(
    jobs_df: DataFrame,
    sources: Sources,
    output_table: StoredTable,
    quarantine_table: StoredTable,
    config: Schedule,
) -> StreamingQuery:
    """Append deduplicated job changes, enriched with sign-on ID and point-in-time department.

    Rows with an incomplete job key or no effective date go to `quarantine_table`. Person and
    organisation lookups use `sources` as they are when the query starts.
    """
    periods_df = department_periods(sources)
    sign_on_table = create_scratch_table(sources.spark, "sign-ons")
    sign_on_table.replace(sign_on_ids(sources), order=["pidm"])
    is_incomplete = F.isnull("posn") | F.isnull("suff") | F.isnull("effective_date")

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        quarantine_table.append(batch_df.filter(is_incomplete), batch)
        valid_df = batch_df.filter(~is_incomplete)
        pruned_df = sign_on_table.read().filter(build_pushdown_filter(valid_df, "pidm"))
        sign_ons_df = semi_join(pruned_df, valid_df, ["pidm"])
        enriched_df = join_splittable(valid_df, sign_ons_df, ["pidm"], "left")
        output_table.append(
            with_department(enriched_df, periods_df).drop("matches"), batch
        )

    return start(
        deduplicate_stream(empty_as_null(jobs_df).select(*JOB_CHANGE_COLUMNS)),
        append_batch,
        config,
    )
