"""Serialize and parse WARC 1.1 (ISO 28500) records, one per gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

READ_BYTES = 1 << 14
MAX_RECORD_BYTES = 1 << 30
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"

_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")


@dataclass
class Record:
    """A parsed WARC record with lowercase header names. `error` is set if it is invalid."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format (`sha1:<base32>`)."""
    return format_sha1_digest(hashlib.sha1(content).digest())


def format_sha1_digest(raw_digest: bytes) -> str:
    return "sha1:" + base64.b32encode(raw_digest).decode()


def build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Build a gzipped record, omitting null headers and percent-encoding control characters."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    )
    escaped_lines = (
        _CONTROL_CHARACTER.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    header_bytes = "\r\n".join(["WARC/1.1", *escaped_lines]).encode()
    return gzip.compress(
        header_bytes + BLANK_LINE + block + BLANK_LINE, compresslevel=6, mtime=0
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping only one record in memory at a time.

    A corrupt gzip member yields one error record, and reading resumes at the next valid member.
    """
    offset, pending, recovering = 0, b"", False
    while pending := pending or stream.read(READ_BYTES):
        try:
            content, pending = _decompress_member(stream, pending)
        except (zlib.error, EOFError) as error:
            if not recovering:
                yield Record(offset, error=f"damaged gzip member: {error}")
            recovering, pending = True, _seek_next_member(stream, offset + 1)
        else:
            recovering = False
            yield _parse_record(offset, content)
        offset = stream.tell() - len(pending)


def _decompress_member(stream: BinaryIO, pending: bytes) -> tuple[bytes, bytes]:
    """Decompress the member starting with `pending`; return its content and any unused bytes."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    content = bytearray()
    while pending:
        content += decompressor.decompress(pending)
        if decompressor.eof:
            return bytes(content), decompressor.unused_data
        if len(content) > MAX_RECORD_BYTES:
            raise zlib.error(f"it holds more than {MAX_RECORD_BYTES} bytes")
        pending = stream.read(READ_BYTES)
    raise EOFError("the archive ends inside it")


def _seek_next_member(stream: BinaryIO, offset: int) -> bytes:
    """Return the buffered bytes from the next gzip magic number onward, or empty bytes at EOF."""
    stream.seek(offset)
    window = b""
    while chunk := stream.read(READ_BYTES):
        window = window[1 - len(GZIP_MAGIC) :] + chunk
        if GZIP_MAGIC in window:
            return window[window.index(GZIP_MAGIC) :]
    return b""


def _parse_record(offset: int, content: bytes) -> Record:
    header_bytes, separator, body = content.partition(BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if not separator or not version.startswith("WARC/"):
        return Record(offset, error="no WARC header")
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip(" \t") for name, _, value in fields}

    length = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", length) or body[int(length) :] != BLANK_LINE:
        return Record(offset, headers, error="Content-Length does not frame the block")
    payload = block = body[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(BLANK_LINE)[2]

    record = Record(
        offset, headers, None if headers.get("warc-type") == "revisit" else payload
    )
    if not _digest_matches(headers.get("warc-block-digest"), block):
        record.error = "the block digest does not match"
    elif record.payload is not None and not _digest_matches(
        headers.get("warc-payload-digest"), payload
    ):
        record.error = "the payload digest does not match"
    return record


def _digest_matches(digest_header: str | None, content: bytes) -> bool:
    """Return whether a base32 or hex digest matches `content`. A missing digest is accepted."""
    if digest_header is None:
        return True
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        base64.b32encode(actual).decode().lower().rstrip("="),
        actual.hex(),
    )
