"""Runtime helpers for corpus operators: shipping code and staging intermediate results."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from rosterfeed.sources.files import FileSystemClient
from rosterfeed.sources.scratch import (
    new_scratch_path,
    scratch_scope,
    get_shared_folder,
)

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A staged row can hold megabytes of text, so the writer must check buffer sizes after every row.
STAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so Python tasks can import it without installing it."""
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    zip_path = f"{get_shared_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    FileSystemClient(spark).write_new(zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_contexts.add(sc)


def stage(df: DataFrame, bucket_by: tuple[int, str] | None = None) -> DataFrame:
    """Write a DataFrame to shared storage, clean up its shuffle files, and read it back.

    This limits recomputation after executor loss to part of one step, and local disk usage to one
    step's shuffle files. Pass `bucket_by=(num_buckets, column)` to let later steps group by that
    column without a shuffle.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "corpus"), bucket_by)


def stage_final_result(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the output of `build_result` and delete the intermediate tables it staged."""
    path = new_scratch_path(spark, "corpus")
    with scratch_scope(spark):
        return _write_and_reload(build_result(), path)


def required_group_count(num_items: int, max_group_size: int) -> int:
    """Return the number of groups needed to hold `num_items`, with a minimum of one."""
    return max(1, -(-num_items // max_group_size))


def _write_and_reload(
    df: DataFrame, path: str, bucket_by: tuple[int, str] | None = None
) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        if bucket_by:
            return _write_and_reload_bucketed(df, path, *bucket_by)
        df.write.options(**STAGE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def _write_and_reload_bucketed(
    df: DataFrame, path: str, num_buckets: int, column: str
) -> DataFrame:
    """Write and reload through a temporary catalog table, which bucketing requires.

    The data files and the returned DataFrame remain valid after the table is dropped.
    """
    spark = df.sparkSession
    table_name = f"rosterfeed_stage_{uuid.uuid4().hex}"
    writer = df.write.options(**STAGE_OPTIONS).bucketBy(num_buckets, column)
    try:
        writer.saveAsTable(table_name, format="parquet", path=path)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
