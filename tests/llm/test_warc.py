"""Tests for WARC archives. Pages are synthetic, and some archives are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from rosterfeed.errors import PathError
from rosterfeed.llm import queries
from rosterfeed.llm.warc import list_captures, read_archives, write_archives
from rosterfeed.llm.warc_records import digest, build_gzip_member, read_records
from tests import support
from tests.support import to_multiset, make_df, get_sample_data_path

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_CONTENT = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0é"


def make_resource_record(content, payload_digest=None):
    return build_gzip_member(
        {"WARC-Type": "resource", "WARC-Payload-Digest": payload_digest}, content
    )


def test_edge_case_pages_round_trip_with_inline_and_streamed_reads(spark, tmp_path):
    large_html = "x" * (17 << 20)
    rows = [
        (2, "http://a", EDGE_CASE_CONTENT),
        (1, "http://b\r\nX: y", EDGE_CASE_CONTENT),
        (None, None, EDGE_CASE_CONTENT),
    ]
    rows += [(3, "http://c", None), (4, "http://d", ""), (6, "f", large_html)] + [
        (5, "e", "5")
    ] * 2
    archive_dir = str(tmp_path / "archives")
    write_archives(
        make_df(spark, PAGES_SCHEMA, rows).withColumn("payload", F.lit(0)), archive_dir
    )

    for inline_bytes in (0, 1 << 30):
        records_df = read_archives(spark, archive_dir, inline_bytes=inline_bytes)
        responses_df = records_df.filter("record_type = 'response'")
        assert dict(responses_df.select("page_id", "payload").collect()) == {
            1: EDGE_CASE_CONTENT.encode(),
            3: b"",
            5: b"5",
            6: large_html.encode(),
        }
    payload_size = len(EDGE_CASE_CONTENT.encode())
    captures_df = list_captures(records_df).filter("error IS NULL")
    assert to_multiset(
        captures_df, "page_id", "url", "record_type", "refers_to", "payload_bytes"
    ) == to_multiset(
        [
            (1, "http://b%0D%0AX: y", "response", None, payload_size),
            (2, "http://a", "revisit", 1, payload_size),
            (None, "about:blank", "revisit", 1, payload_size),
            (3, "http://c", "response", None, 0),
            (4, "http://d", "revisit", 3, 0),
            (5, "e", "response", None, 1),
            (5, "e", "revisit", 5, 1),
            (6, "f", "response", None, len(large_html)),
        ]
    )
    archive_paths = list(tmp_path.glob("archives/*.warc.gz"))
    assert archive_paths and all(
        gzip.decompress(path.read_bytes())[:8] == b"WARC/1.1" for path in archive_paths
    )
    with pytest.raises(PathError):
        write_archives(make_df(spark, PAGES_SCHEMA, []), archive_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(0, "u", "ab"), (1, "u", "ab"), (2, "u", "abc"), (3, "u", "abc")],
    )
    write_archives(pages_df, f"{tmp_path}/out", min_revisit_bytes=3)
    records_df = read_archives(spark, f"{tmp_path}/out")
    assert to_multiset(list_captures(records_df), "refers_to") == to_multiset(
        [(None,)] * 3 + [(2,)]
    )
    assert (
        list_captures(records_df.filter("page_id = 3")).first().error
        == "the response is missing"
    )


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (make_resource_record(b"body", digest(b"other")), "payload digest"),
        (
            gzip.compress(
                gzip.decompress(make_resource_record(b"body")).replace(b"ody", b"odd")
            ),
            "block digest",
        ),
        (
            gzip.compress(gzip.decompress(make_resource_record(b"body"))[:-1]),
            "Content-Length",
        ),
        (gzip.compress(b"plain text"), "no WARC header"),
        (make_resource_record(b"body")[:-12], "damaged gzip member"),
        (b"no gzip \x1f\x8b\x08 at all", "damaged gzip member"),
    ],
    ids=["payload", "block", "framing", "header", "cut short", "noise"],
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    random_payload = random.Random(0).randbytes(100_000)
    first = make_resource_record(random_payload, digest(random_payload))
    last = make_resource_record(b"last")
    before, corrupt, after = read_records(io.BytesIO(first + damaged + last))
    assert (before.payload, after.payload) == (random_payload, b"last")
    assert before.error is after.error is None
    assert error in corrupt.error
    assert (corrupt.offset, after.offset) == (len(first), len(first + damaged))


def test_round_trip_preserves_sample_page_sizes_and_digests(spark):
    data_dir = get_sample_data_path("sf0.001")
    expected = []
    for page in support.read_records(data_dir, "pages"):
        html = page["html"].encode()
        sha1 = base64.b32encode(hashlib.sha1(html).digest()).decode()
        expected.append((page["page_id"], len(html), sha1, None))
    captures_df = queries.warc_round_trip(spark, data_dir)
    assert to_multiset(
        captures_df, "page_id", "payload_bytes", "payload_digest", "error"
    ) == to_multiset(expected)
