"""SparkSession factory with configuration tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    # Let adaptive query execution (AQE) split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming queries never drop late rows, so state grows with the data and must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A run reuses more plan fragments than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "rosterfeed",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Jobs produce the same results with any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_SETTINGS, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
