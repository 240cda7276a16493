"""Write web pages to WARC archives with payload deduplication, and read archives back."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rosterfeed.errors import PathError
from rosterfeed.llm.runtime import ship_library, stage
from rosterfeed.llm.warc_records import (
    format_sha1_digest,
    build_gzip_member,
    read_records,
)
from rosterfeed.operators.joins import join_splittable, union_all
from rosterfeed.sources.files import FileSystemClient

EXTENSION = ".warc.gz"
INLINE_BYTES = 64 << 20
BATCH_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_RECORD_SCHEMA = "archive string, offset long, headers map<string, string>, payload binary, error string"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per row to a new directory, producing one archive per task.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the smallest id becomes a response record
    and the rest become revisit records that refer to it. Null ids sort last, and fully duplicate
    rows are deduplicated the same way. The id is written to a `Page-ID` header, and a null URL
    becomes `about:blank`. Other columns are ignored.
    """
    spark = pages.sparkSession
    fs = FileSystemClient(spark)
    if fs.exists(output_dir):
        raise PathError(f"'{output_dir}' already exists")
    ship_library(spark)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    captures = pages.select(
        F.col(id_column).alias("page_id"),
        F.coalesce(url_column, F.lit("about:blank")).alias("url"),
        F.coalesce(F.col(html_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    records = _plan_records(
        captures.withColumn("sha1", F.sha1("payload")), min_revisit_bytes, warc_date
    )

    # Spark's text writer writes bytes unchanged and commits each task's file exactly once on any
    # file system. It always appends a line separator, so we use that as each gzip member's last
    # byte: the most significant byte of the uncompressed size, which is zero.
    members = records.mapInArrow(
        lambda batches: _encode_members(batches, warc_date), "value binary"
    )
    members.select(F.col("value").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )

    def rename_part_file(name: str) -> None:
        fs.rename(
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}{EXTENSION}",
        )

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(rename_part_file, fs.names(output_dir)))


def read_archives(
    spark: SparkSession, path: str, *, inline_bytes: int = INLINE_BYTES
) -> DataFrame:
    """Read the archives at or under `path`, one row per record. Archives are not split.

    Each row has `archive`, `offset`, `record_id`, `record_type`, `page_id`, `url`,
    `payload_digest`, `refers_to` (a record id), all `headers`, `payload` (null for a revisit)
    and `error`, which is null unless the gzip member, record framing or a digest is invalid.

    Archives of up to `inline_bytes` are loaded by Spark. Larger ones are streamed through
    PyArrow's file systems, which need their own access to the underlying storage.
    """
    ship_library(spark)
    options = {"pathGlobFilter": f"*{EXTENSION}", "recursiveFileLookup": "true"}
    files = spark.read.load(path, "binaryFile", **options)
    is_small = F.col("length") <= inline_bytes
    archives = union_all(
        [
            files.where(is_small).select("path", "content"),
            files.where(~is_small).select("path"),
        ]
    )
    arrow_type = to_arrow_type(StructType.fromDDL(_RECORD_SCHEMA))
    headers = F.col("headers")
    return archives.mapInArrow(
        lambda batches: _scan(batches, arrow_type), _RECORD_SCHEMA
    ).select(
        "archive",
        "offset",
        headers["warc-record-id"].alias("record_id"),
        headers["warc-type"].alias("record_type"),
        headers["page-id"].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-payload-digest"].alias("payload_digest"),
        headers["warc-refers-to"].alias("refers_to"),
        "headers",
        "payload",
        "error",
    )


def list_captures(records: DataFrame) -> DataFrame:
    """Return all response, revisit and error records, without their headers or payloads.

    `payload_bytes` is the size of the full payload, and `refers_to` is resolved to the page id of
    the referenced response. A revisit whose response is missing is flagged with an error.
    """
    is_capture_or_error = F.col("record_type").isin(
        "response", "revisit"
    ) | F.isnotnull("error")
    with_sizes = records.where(is_capture_or_error).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    captures = stage(with_sizes.drop("headers", "payload"))
    responses = (
        captures.where(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(
            F.min("page_id").alias("first_page"),
            F.min("payload_bytes").alias("first_bytes"),
        )
    )
    is_orphaned = (F.col("record_type") == "revisit") & F.isnull("first_bytes")
    resolved = join_splittable(captures, responses, ["refers_to"], "left").withColumns(
        {
            "refers_to": F.col("first_page"),
            "payload_bytes": F.coalesce("payload_bytes", "first_bytes"),
            "error": F.coalesce(
                "error", F.when(is_orphaned, "the response is missing")
            ),
        }
    )
    return resolved.select(captures.columns)


def _plan_records(
    captures: DataFrame, min_revisit_bytes: int, warc_date: str
) -> DataFrame:
    """Build a `record` per row, with the original in `first` for revisits, or else the `payload`.

    Record types are assigned from digests alone, and each distinct payload is shuffled once.
    """
    record = F.struct(
        F.isnull("page_id").alias("nameless"),
        "page_id",
        "url",
        F.monotonically_increasing_id().alias("number"),
    )
    size = F.length("payload").alias("size")
    metadata = stage(captures.select("sha1", size, record.alias("record")))
    record_id = F.unhex(
        F.md5(F.concat_ws(" ", F.lit(warc_date), "sha1", F.to_json("record")))
    )
    metadata = metadata.withColumn("record", F.col("record").withField("id", record_id))
    first_records = metadata.groupBy("sha1").agg(F.min("record").alias("first"))
    metadata = stage(join_splittable(metadata, first_records, ["sha1"]))
    is_revisit = (F.col("record.id") != F.col("first.id")) & (
        F.col("size") >= min_revisit_bytes
    )
    payloads = captures.select("sha1", "payload").dropDuplicates(["sha1"])
    responses = metadata.where(~is_revisit).drop("first").join(payloads, "sha1")
    return union_all([responses, metadata.where(is_revisit)])


def _encode_members(
    batches: Iterator[pa.RecordBatch], warc_date: str
) -> Iterator[pa.RecordBatch]:
    """Yield an archive's gzip members, warcinfo first, each without its trailing zero byte."""
    warcinfo_written = False
    for batch in batches:
        for start in range(0, len(batch), 256):
            members = [] if warcinfo_written else [_build_warcinfo_record(warc_date)]
            members += [
                _build_capture_record(row, warc_date)
                for row in batch.slice(start, 256).to_pylist()
            ]
            # A record of 16 MiB or more may end in a nonzero byte, so append a small one that won't.
            zero_terminated = (
                member + _build_warcinfo_record(warc_date) if member[-1] else member
                for member in members
            )
            yield pa.record_batch(
                {"value": [member[:-1] for member in zero_terminated]}
            )
            warcinfo_written = True


def _build_warcinfo_record(warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": warc_date,
        "Content-Type": "application/warc-fields",
    }
    return build_gzip_member(
        headers, b"software: rosterfeed\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(row: dict, warc_date: str) -> bytes:
    record, original = row["record"], row["first"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_urn(record),
        "WARC-Date": warc_date,
        "WARC-Target-URI": record["url"],
        "WARC-Payload-Digest": format_sha1_digest(bytes.fromhex(row["sha1"])),
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _format_record_urn(original)
        headers["WARC-Refers-To-Target-URI"] = original["url"]
        headers["WARC-Refers-To-Date"] = warc_date
    return build_gzip_member(
        headers, HTTP_HEADER_TEMPLATE % row["size"] + (row["payload"] or b"")
    )


def _format_record_urn(record: dict) -> str:
    return f"<{uuid.UUID(bytes=record['id'], version=3).urn}>"


def _scan(
    batches: Iterator[pa.RecordBatch], arrow_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with (
                io.BytesIO(content.as_py()) if content.is_valid else _open_archive(path)
            ) as stream:
                for record in read_records(stream):
                    rows.append(
                        (
                            path,
                            record.offset,
                            record.headers,
                            record.payload,
                            record.error,
                        )
                    )
                    buffered_bytes += len(record.payload or b"") + 1_000
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(rows, arrow_type)
                        )
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))


def _open_archive(path: str) -> BinaryIO:
    fs, fs_path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    return io.BufferedReader(fs.open_input_file(fs_path), BATCH_BYTES)
