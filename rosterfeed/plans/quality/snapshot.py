"""Snapshots of all feed sources, so that multiple jobs can read the same data."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rosterfeed.errors import TableError
from rosterfeed.functions.text import empty_as_null
from rosterfeed.operators.joins import union_all
from rosterfeed.plans.steps import step
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.schemas import FEED_TABLES
from rosterfeed.sources.tables import CommitLog

PARALLEL_COPIES = 5
COUNT_COLUMNS = ("rows_read", "empty_strings", "rows_written", "null_values")

# `monotonically_increasing_id` starts each partition at a multiple of this.
_IDS_PER_PARTITION = 1 << 33
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load_snapshot(sources: Sources, snapshot_dir: str) -> DataFrame:
    """Copy the feed sources, converting '' to null and deduplicating; return counts per table.

    All schemas are validated before anything is written. The copy is committed as the directory's
    `latest_snapshot` only once it is complete, so an interrupted load can safely be rerun.
    """
    with step("load source snapshot"), ThreadPoolExecutor(PARALLEL_COPIES) as pool:
        source_dfs = list(pool.map(sources.raw, FEED_TABLES))
        commit_log = CommitLog(sources.spark, snapshot_dir)
        previous_commit = commit_log.latest()
        snapshot_id = uuid.uuid4().hex
        paths = [
            f"{snapshot_dir}/data/{snapshot_id}/{table}.parquet"
            for table in FEED_TABLES
        ]
        with _shuffle_cleanup_enabled(sources.spark):
            counts = union_all(pool.map(_copy_table, FEED_TABLES, source_dfs, paths))
        commit_log.add({"snapshot": snapshot_id}, previous_commit)
        return counts


def latest_snapshot(spark: SparkSession, snapshot_dir: str) -> Sources:
    """Return the latest committed snapshot in a directory."""
    commit = CommitLog(spark, snapshot_dir).latest()
    if commit is None:
        raise TableError(f"no snapshot has been stored at '{snapshot_dir}'")
    return Sources.from_folder(spark, f"{snapshot_dir}/data/{commit['snapshot']}")


def store_bucketed(sources: Sources, database: str) -> Sources:
    """Copy the feed sources into new tables in a database, bucketed by person (`pidm`).

    Jobs reading these tables avoid shuffling them by person, as long as they run with the same
    `spark.sql.shuffle.partitions`. Each bucket is read by a single task, so a table with a hot
    key is written without bucketing.
    """
    spark = sources.spark
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with step("store bucketed sources"):
        for name in FEED_TABLES:
            df = sources.raw(name)
            writer = df.write
            if "pidm" in df.columns and not sources.hot_people([name]):
                writer = df.repartition(num_buckets, "pidm").write.bucketBy(
                    num_buckets, "pidm"
                )
            writer.saveAsTable(f"{database}.{name}", format="parquet")
    return Sources.from_database(spark, database)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete each table's shuffle files as soon as it is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _copy_table(table: str, rows: DataFrame, path: str) -> DataFrame:
    """Write one table and return a single row of counts observed during the write."""
    empty_count_sql = " + ".join(
        f"count_if({name} = '')" for name, dtype in rows.dtypes if dtype == "string"
    )
    null_count_sql = " + ".join(f"count_if({name} IS NULL)" for name in rows.columns)
    read_metrics = F.count("*").alias("rows_read"), F.expr(empty_count_sql).alias(
        "empty_strings"
    )
    write_metrics = F.count("*").alias("rows_written"), F.expr(null_count_sql).alias(
        "null_values"
    )

    read_observation = Observation()
    write_observation = Observation()
    is_partition_start = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    tagged = rows.withColumn(
        "_opens", F.when(is_partition_start, F.spark_partition_id())
    )
    observed = tagged.observe(
        read_observation, *read_metrics, F.collect_list("_opens").alias("partitions")
    )
    empty_as_null(observed.drop("_opens")).distinct().observe(
        write_observation, *write_metrics
    ).write.parquet(path)

    counts = dict.fromkeys(COUNT_COLUMNS, 0) | write_observation.get
    # Spark prunes an empty source from the plan, along with its observation.
    if counts["rows_written"]:
        counts |= read_observation.get
        # A partition recomputed after losing its shuffle output is double-counted, so recount.
        if len(set(counts["partitions"])) < len(counts["partitions"]):
            counts |= rows.agg(*read_metrics).first().asDict()
    return rows.sparkSession.range(1, numPartitions=1).select(
        F.lit(table).alias("table_name"),
        *(F.lit(counts[name]).cast("long").alias(name) for name in COUNT_COLUMNS),
    )
