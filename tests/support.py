"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterfeed.operators.placement import HOT_KEY_SETTING
from rosterfeed.sources.schemas import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
DATA_SETS = ["sample", "odd"]

# Low enough that the most frequent person and state in the edge-case tables count as hot keys.
EDGE_CASE_HOT_KEY_ROWS = 40


def get_sample_data_path(scale: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(data_dir, scale)


def write_table(path: Path, table: str, records: Sequence[Mapping]) -> None:
    """Write records to Parquet with a source table's schema; omitted columns are null."""
    assert all(set(record) <= set(SCHEMAS[table].names) for record in records)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all source tables; any missing from `tables` are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_records(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def make_df(
    spark: SparkSession, schema_ddl: str, values: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Convert rows to a multiset, so comparisons ignore row order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the source tables and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, folder: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(folder, sql)
    assert actual_df.dtypes == expected_dtypes
    assert to_multiset(actual_df) == to_multiset(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def data_set(spark: SparkSession, name: str, odd_folder: str) -> Iterator[str]:
    """Yield the sample path, or the edge-case path with hot keys and a DST time zone configured."""
    if name == "sample":
        yield get_sample_data_path("sf0.01")
        return
    overrides = {
        HOT_KEY_SETTING: EDGE_CASE_HOT_KEY_ROWS,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, overrides):
        yield odd_folder


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark: SparkSession) -> int:
    """Return the cumulative number of shuffle records written by a local session."""
    executor = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    return executor.head().metricRegistry().counter("shuffleRecordsWritten").getCount()


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = prev_costs[column] + (source_char != target_char)
            costs.append(
                min(prev_costs[column + 1] + 1, costs[column] + 1, substitution_cost)
            )
    return costs[-1]


def read_feed_bytes(parts_dir: str | Path) -> bytes:
    """Return the contents of a feed's part files, concatenated in file name order."""
    return b"".join(
        part.read_bytes() for part in sorted(Path(parts_dir).glob("part-*"))
    )
