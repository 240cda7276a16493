"""Read a source table as a stream and apply its micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterfeed.sources import parquet
from rosterfeed.sources.scratch import new_scratch_path, scratch_scope
from rosterfeed.sources.tables import Batch

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval (such as "1 minute") for a streaming query.

    Without an interval, the query processes all available data and then stops. `state_partitions`
    defaults to the session's shuffle partitions and cannot be changed after the first run.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None


def read_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `folder` using the source table's declared schema.

    A file with a missing column or an incompatible type fails the query before its batch is
    applied; `await_termination` raises the failure as a `SchemaError`.
    """
    reader = spark.readStream.schema(parquet.schema_with_sentinels(table))
    reader = reader.option("recursiveFileLookup", "true")
    # By default, Spark ignores files more than a week older than the latest one.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream_df = reader.parquet(folder)
    parquet.validate_footers(spark, table, folder)
    return parquet.fail_on_missing_columns(stream_df, table)


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, re-raising schema failures as `SchemaError`."""
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if schema_error := parquet.as_schema_error(error):
            raise schema_error from error
        raise


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if all its occurrences so far have one batch timestamp.
    """
    timestamped_df = stream_df.withColumn("_batch", F.current_timestamp())
    is_new = (F.min("_batch") == F.max("_batch")).alias("_new")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new)
        .filter("_new")
        .drop("_new")
    )


def start(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, Batch], None],
    config: Schedule,
    aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that calls `apply_batch(df, batch)` per micro-batch; retries keep their number.

    New or updated rows are passed through `aggregate`, if given, and staged in shared scratch
    storage first. They can then be read repeatedly without re-running stateful operators, and are
    planned as a regular batch query with accurate size statistics.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            path = new_scratch_path(spark, "batch")
            output_df = aggregate(batch_df) if aggregate else batch_df
            output_df.write.parquet(path)
            staged_df = spark.read.schema(output_df.schema).parquet(path)
            apply_batch(staged_df, Batch(config.checkpoint, batch_id))

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    if config.interval:
        writer = writer.trigger(processingTime=config.interval)
    else:
        writer = writer.trigger(availableNow=True)
    # There is no per-query option for this, so set it on the session, which is cloned at start.
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    spark.conf.set(
        SHUFFLE_PARTITIONS_CONF, config.state_partitions or original_partitions
    )
    try:
        return writer.option("checkpointLocation", config.checkpoint).start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, original_partitions)
