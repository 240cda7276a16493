"""Render, write and read delimited feed files.

Downstream consumers do not support escaping, so Spark's CSV format, which escapes and trims, cannot
be used. Lines are rendered with column expressions and written as plain text instead.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfeed.errors import HeaderError, LineTooLongError, PathError
from rosterfeed.functions.text import empty_as_null
from rosterfeed.sources.files import FileSystemClient
from rosterfeed.sources.scratch import materialize

log = logging.getLogger(__name__)

# Consumer requirements: the line terminator and the maximum line size, terminator included.
LINE_END = "\r\n"
MAX_LINE_BYTES = 32767

# Part files go in a partition of the feed directory, which Spark replaces only once all are written.
_FEED_PARTITION = ("feed", "parts")
PARTS_FOLDER = "=".join(_FEED_PARTITION)
REJECTED_FOLDER = "rejected"
# Holds an empty marker file for each file name the feed has been delivered under.
_NAMES_FOLDER = "_names"


@dataclass(frozen=True)
class FeedLayout:
    """Record layout of a feed: string columns, header labels, delimiter, quoting and trimming."""

    columns: Sequence[str]
    labels: Sequence[str]
    delimiter: str
    quote: str = ""
    trim: bool = False

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.columns):
            raise ValueError(
                f"{len(self.columns)} labels are needed, not {len(self.labels)}"
            )

    @property
    def header(self) -> str:
        labels = (label.strip(" ") if self.trim else label for label in self.labels)
        return self.quote + self._separator.join(labels) + self.quote

    def render(self) -> Column:
        """Render a row as a line with no terminator. Nulls become empty fields; nothing is escaped."""
        fields = (F.trim(name) if self.trim else F.col(name) for name in self.columns)
        empty, quote = F.lit(""), F.lit(self.quote)
        joined = F.concat_ws(
            self._separator, *(F.coalesce(field, empty) for field in fields)
        )
        return F.concat(quote, joined, quote) if self.quote else joined

    def sanitize(self, rows: DataFrame) -> DataFrame:
        """Replace CR, LF and the quote character (or the delimiter, if unquoted) with spaces."""
        unsafe_chars = f"\r\n{self.quote or self.delimiter}"
        spaces = " " * len(unsafe_chars)
        return rows.withColumns(
            {name: F.translate(name, unsafe_chars, spaces) for name in self.columns}
        )

    def split(self, record: Column) -> Column:
        """Split a record into an array of unquoted fields."""
        inner = F.substring(record, 2, F.length(record) - 2) if self.quote else record
        return F.split(inner, re.escape(self._separator))

    def is_sound(self, record: Column) -> Column:
        """Check that a record has the expected field count and, if required, quotes each field."""
        if not self.quote:
            return F.size(self.split(record)) == len(self.columns)
        quote = re.escape(self.quote)
        delimiter = re.escape(self.delimiter)
        field_pattern = f"{quote}[^{quote}]*+{quote}"
        return record.rlike(
            rf"\A{field_pattern}(?:{delimiter}{field_pattern}){{{len(self.columns) - 1}}}\z"
        )

    @property
    def _separator(self) -> str:
        return self.quote + self.delimiter + self.quote


@dataclass(frozen=True)
class FeedDelivery:
    """Result of a feed export: output path, written lines (`is_header`, `line`) and rejected lines."""

    path: str
    lines: DataFrame
    rejected: DataFrame


def line_bytes(line: Column) -> Column:
    """Return the size of a line in UTF-8 bytes, including the line terminator."""
    return F.octet_length(line) + len(LINE_END)


def validate_file_name(file_name: str) -> None:
    """Raise `PathError` unless `file_name` is a base name that is neither hidden nor reserved."""
    is_reserved = file_name in (PARTS_FOLDER, REJECTED_FOLDER)
    if is_reserved or not re.fullmatch(r"[^/:_.][^/:]*", file_name):
        raise PathError(f"cannot deliver a feed as '{file_name}'")


def write_feed(
    rows: DataFrame,
    layout: FeedLayout,
    folder: str,
    strict: bool = False,
    file_name: str | None = None,
    sanitize: bool = False,
) -> FeedDelivery:
    """Write the header and the deduplicated lines of `rows`, overwriting the feed in `folder`.

    Part files are written in parallel to `<folder>/feed=parts`; read in name order, they start
    with the header. With `file_name`, one executor also writes the feed as a single file,
    regardless of size. Files from earlier exports that still exist are refreshed too, so consumers
    never pick up stale data. Existing output is replaced only once its replacement is complete.

    Overlong lines are quarantined in `<folder>/rejected`; with `strict` they fail the export before
    the previous feed is modified. Values are written unchanged unless `sanitize` is set.
    """
    spark = rows.sparkSession
    fs = FileSystemClient(spark)
    if file_name is not None:
        validate_file_name(file_name)
    fs.make_folder(folder)
    fs.check_replaceable(f"{folder}/{PARTS_FOLDER}", ".txt")
    fs.check_replaceable(f"{folder}/{REJECTED_FOLDER}", ".parquet")

    export_df = layout.sanitize(rows) if sanitize else rows
    rendered_df = materialize(
        export_df.select(layout.render().alias("line")).distinct()
    )
    within_limit = line_bytes(F.col("line")) <= MAX_LINE_BYTES
    rejected_df = _quarantine_overlong_lines(
        rendered_df.filter(~within_limit), f"{folder}/{REJECTED_FOLDER}", strict
    )
    header_df = spark.range(1, numPartitions=1).select(
        F.lit(True).alias("is_header"), F.lit(layout.header).alias("line")
    )
    lines_df = header_df.unionByName(
        rendered_df.filter(within_limit).withColumn("is_header", F.lit(False))
    )

    with fs.temporary_folder(folder, "_draft-") as staging_dir:
        staged_files = {
            name: _write_one_file(lines_df, f"{staging_dir}/{i}")
            for i, name in enumerate(_track_file_names(fs, folder, file_name))
        }
        _replace_parts(lines_df, folder)
        for name, staged_path in staged_files.items():
            fs.rename(staged_path, f"{folder}/{name}", replace=True)
    path = f"{folder}/{file_name or PARTS_FOLDER}"
    log.info("feed written to %s", path)
    return FeedDelivery(path, lines_df, rejected_df)


def read_feed(
    spark: SparkSession, path: str, layout: FeedLayout, quarantine: str
) -> DataFrame:
    """Parse a feed file or directory of part files as its consumer would; empty fields become null.

    Malformed records are excluded and written to `<quarantine>/records` with their field count.
    """
    fs = FileSystemClient(spark)
    part_files = (
        [path] if fs.is_file(path) else [f"{path}/{name}" for name in fs.names(path)]
    )
    if not part_files:
        raise PathError(f"no feed at '{path}'")
    expected_header = (layout.header + LINE_END).encode()
    if fs.read_bytes(part_files[0], len(expected_header)) != expected_header:
        raise HeaderError(
            f"'{part_files[0]}' does not start with the header {layout.header!r}"
        )

    # Skip only the first record; later records are data even if they match the header.
    first_part_df = spark.read.text(part_files[0], lineSep=LINE_END)
    records_df = first_part_df.filter(F.monotonically_increasing_id() > 0)
    if part_files[1:]:
        records_df = records_df.unionByName(
            spark.read.text(part_files[1:], lineSep=LINE_END)
        )

    record = F.col("value")
    is_valid = layout.is_sound(record)
    fields = layout.split(record)
    fs.make_folder(quarantine)
    fs.check_replaceable(f"{quarantine}/records", ".parquet")
    malformed_df = records_df.filter(~is_valid).select(
        record.alias("record"), F.size(fields).alias("field_count")
    )
    malformed_df.write.parquet(f"{quarantine}/records", mode="overwrite")
    select_exprs = (f"fields[{i}] AS `{name}`" for i, name in enumerate(layout.columns))
    return empty_as_null(
        records_df.filter(is_valid)
        .select(fields.alias("fields"))
        .selectExpr(*select_exprs)
    )


def _quarantine_overlong_lines(
    overlong_df: DataFrame, path: str, strict: bool
) -> DataFrame:
    overlong_df.write.parquet(path, mode="overwrite")
    quarantined_df = overlong_df.sparkSession.read.schema(overlong_df.schema).parquet(
        path
    )
    if not quarantined_df.isEmpty():
        message = f"some lines exceed {MAX_LINE_BYTES} bytes; see '{path}'"
        if strict:
            raise LineTooLongError(message)
        log.warning(message)
    return quarantined_df


def _track_file_names(
    fs: FileSystemClient, folder: str, file_name: str | None
) -> list[str]:
    """Record `file_name` and return it with the names of earlier exports that still exist."""
    marker_dir = f"{folder}/{_NAMES_FOLDER}"
    if file_name and not fs.exists(f"{marker_dir}/{file_name}"):
        fs.write_new(f"{marker_dir}/{file_name}", b"")
    names = fs.names(marker_dir)
    return [
        name for name in names if name == file_name or fs.exists(f"{folder}/{name}")
    ]


def _write_one_file(lines_df: DataFrame, folder: str) -> str:
    sorted_df = lines_df.repartition(1).sortWithinPartitions(F.desc("is_header"))
    sorted_df.select("line").write.option("maxRecordsPerFile", 0).text(
        folder, "none", LINE_END
    )
    (name,) = FileSystemClient(lines_df.sparkSession).names(folder)
    return f"{folder}/{name}"


def _replace_parts(lines_df: DataFrame, folder: str) -> None:
    partition_col, partition_value = _FEED_PARTITION
    writer = lines_df.select(
        "line", F.lit(partition_value).alias(partition_col)
    ).write.partitionBy(partition_col)
    writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.text(folder, "none", LINE_END)
