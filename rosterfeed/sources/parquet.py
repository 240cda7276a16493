"""Read Parquet sources, validating every file against the declared schema.

Spark reads a column missing from a file as null, and in these tables null often means "current" or
"active". Schema merging detects type mismatches, but hides columns missing from only some files.
To detect those, columns are read with a sentinel default that Spark fills in when they are missing.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rosterfeed.errors import SchemaError
from rosterfeed.operators.joins import union_all
from rosterfeed.sources.files import FileSystemClient
from rosterfeed.sources.schemas import SCHEMAS, TIME, validate_schema

# Default value, by data type, for a column missing from a file. Sentinels are outside the range of
# real data, so Parquet footer statistics let the scan skip valid files.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\uffff\uffff absent'",
    "bigint": "-9223372036854775801L",
    "int": "-2147483641",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59.999993'",
}

_STREAM_SCHEMA_ERROR_PATTERN = re.compile(
    r"table \w+: \w+ is missing in '[^']*'|PARQUET_COLUMN_DATA_TYPE_MISMATCH\].*?(?= SQLSTATE|$)",
    re.MULTILINE,
)


def read_parquet(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a file or folder with the table's schema; raise `SchemaError` naming an invalid file."""
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    validate_footers(spark, table, path)
    if not FileSystemClient(spark).is_file(path):
        for (candidate_uri,) in _find_files_missing_columns(
            spark, table, path
        ).toLocalIterator():
            _bisect_invalid_files(spark, table, [candidate_uri])
    return df.selectExpr(*SCHEMAS[table].names)


def validate_footers(spark: SparkSession, table: str, path: str) -> None:
    """Raise if a column has the wrong type in any file or is missing from all of them.

    The check itself takes a single Spark job.
    """
    sample_path = FileSystemClient(spark).first_file(path)
    if sample_path and _find_schema_mismatch(spark, table, [path], sample_path):
        reader = spark.read.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
        _bisect_invalid_files(spark, table, sorted(reader.parquet(path).inputFiles()))


def schema_with_sentinels(table: str) -> StructType:
    """Return the declared schema with the sentinel defaults `fail_on_missing_columns` checks."""
    return StructType(
        [
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": _sentinel_literal(field)},
            )
            for field in SCHEMAS[table]
        ]
    )


def fail_on_missing_columns(df: DataFrame, table: str) -> DataFrame:
    """Fail on the first row from a file with a missing column.

    Intended for streaming reads, where files cannot be validated up front.
    """
    missing_column = F.coalesce(
        *(F.when(_is_sentinel(field), field.name) for field in SCHEMAS[table])
    )
    file_path = F.col("_metadata.file_path")
    message = F.format_string(
        f"table {table}: %s is missing in '%s'", missing_column, file_path
    )
    # Overwrite the column metadata so the sentinel defaults do not propagate to downstream tables.
    return df.filter(F.assert_true(missing_column.isNull(), message).isNull()).select(
        *(
            F.col(name).alias(name, metadata={"source": table})
            for name in SCHEMAS[table].names
        )
    )


def as_schema_error(error: Exception) -> SchemaError | None:
    """Convert a read failure to a `SchemaError`, or return None if it is not schema-related."""
    match = _STREAM_SCHEMA_ERROR_PATTERN.search(str(error))
    return match and SchemaError(match[0].rpartition("] ")[2])


def _sentinel_literal(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _is_sentinel(field: StructField) -> Column:
    return F.expr(f"{field.name} = {_sentinel_literal(field)}")


def _find_files_missing_columns(
    spark: SparkSession, table: str, path: str
) -> DataFrame:
    """Return the paths of files in which any column reads as its sentinel.

    TIMESTAMP_NTZ predicates cannot use Parquet statistics, so they are applied separately and only
    those columns need a full scan.
    """
    df = spark.read.schema(schema_with_sentinels(table)).parquet(path)
    ntz_checks = [
        _is_sentinel(field) for field in SCHEMAS[table] if field.dataType == TIME
    ]
    other_checks = [
        _is_sentinel(field) for field in SCHEMAS[table] if field.dataType != TIME
    ]
    flagged_dfs = (
        df.filter(reduce(operator.or_, checks))
        for checks in (ntz_checks, other_checks)
        if checks
    )
    return union_all(
        flagged_df.select("_metadata.file_path") for flagged_df in flagged_dfs
    ).distinct()


def _bisect_invalid_files(spark: SparkSession, table: str, uris: Sequence[str]) -> None:
    """Bisect the file list and raise `SchemaError` for the first file with a schema mismatch."""
    paths = [FileSystemClient.path_of(uri) for uri in uris]
    if mismatch := _find_schema_mismatch(spark, table, paths, paths[0]):
        if len(uris) == 1:
            raise SchemaError(f"{mismatch} in '{paths[0]}'")
        _bisect_invalid_files(spark, table, uris[: len(uris) // 2])
        _bisect_invalid_files(spark, table, uris[len(uris) // 2 :])


def _find_schema_mismatch(
    spark: SparkSession, table: str, paths: Sequence[str], sample_path: str
) -> str | None:
    """Describe how the merged schema differs from the declared one, or return None if it matches.

    Partition columns are detected from `sample_path`. They are encoded in folder names rather than
    in the files, so they have no stored type to validate.
    """
    partition_fields = [
        field for field in SCHEMAS[table] if f"/{field.name}=" in sample_path
    ]
    try:
        merged_schema = spark.read.parquet(
            *paths, mergeSchema=True, recursiveFileLookup=True
        ).schema
        validate_schema(table, StructType([*merged_schema, *partition_fields]))
    except SchemaError as error:
        return str(error)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return f"table {table}: the files disagree"
    return None
