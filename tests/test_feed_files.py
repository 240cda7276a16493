"""Byte-level tests of feed files. Values are synthetic, and some are intentionally malformed."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rosterfeed.errors import HeaderError, LineTooLongError, PathError
from rosterfeed.sources import feeds
from rosterfeed.sources.feeds import MAX_LINE_BYTES, FeedLayout, read_feed, write_feed
from tests.support import to_multiset, read_feed_bytes, make_df, settings

PARTS = feeds.PARTS_FOLDER
TSV_LAYOUT = FeedLayout(["a", "b"], ["A", "B"], delimiter="\t")
QUOTED_CSV_LAYOUT = FeedLayout(
    ["a", "b"], ["A", "B b"], delimiter=",", quote='"', trim=True
)


@pytest.fixture
def export(spark, tmp_path):
    def write(values, layout=TSV_LAYOUT, folder=str(tmp_path / "feed"), **options):
        return write_feed(
            make_df(spark, "a string, b string", values), layout, folder, **options
        )

    return write


def test_tsv_values_are_written_verbatim(export):
    assert (
        read_feed_bytes(export([(None, ' "é\\ ')]).path)
        == 'A\tB\r\n\t "é\\ \r\n'.encode()
    )


def test_quoted_values_are_trimmed_and_deduplicated_but_not_escaped(export):
    delivery = export(
        [(' 1 "A" St, 2\t', None), ('1 "A" St, 2\t ', " ")], QUOTED_CSV_LAYOUT
    )
    assert read_feed_bytes(delivery.path) == b'"A","B b"\r\n"1 "A" St, 2\t",""\r\n'


def test_empty_feed_overwrites_previous_feed_and_keeps_unrelated_files(
    export, tmp_path
):
    export([("old", "old")], file_name="feed.txt")
    (tmp_path / "feed" / "notes.txt").write_text("kept")
    delivery = export([], file_name="feed.txt")
    assert (
        Path(delivery.path).read_bytes()
        == read_feed_bytes(tmp_path / "feed" / PARTS)
        == b"A\tB\r\n"
    )
    assert (tmp_path / "feed" / "notes.txt").read_text() == "kept"


def test_parts_folder_with_unrelated_files_is_not_overwritten(export, tmp_path):
    unrelated_file = tmp_path / "feed" / PARTS / "inventory.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("kept")
    with pytest.raises(PathError, match="no earlier run wrote"):
        export([])
    assert unrelated_file.read_text() == "kept"


def test_part_files_match_single_file(spark, export, tmp_path):
    values = [(f"{n}\r", f"\n{n}\r") for n in range(300)]
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.maxPartitionBytes": 101,
    }
    with settings(spark, small_partition_conf):
        single_file = export(values, file_name="feed.txt").path
        parts_dir = tmp_path / "feed" / PARTS
        assert len(list(parts_dir.glob("part-*"))) > 2
        assert Path(single_file).read_bytes() == read_feed_bytes(parts_dir)
        for path in (single_file, str(parts_dir)):
            assert to_multiset(
                read_feed(spark, path, TSV_LAYOUT, str(tmp_path / "broken"))
            ) == to_multiset(values)


def test_named_file_ignores_max_records_per_file(spark, export):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 2}):
        path = export([(str(n), None) for n in range(9)], file_name="feed.txt").path
    header, *lines = Path(path).read_text().splitlines()
    assert (header, sorted(lines)) == ("A\tB", [f"{n}\t" for n in range(9)])


@pytest.mark.parametrize("later_name", [None, "other.txt"])
def test_later_export_leaves_no_stale_named_file(export, tmp_path, later_name):
    named_file = Path(export([("old", None)], file_name="feed.txt").path)
    export([("new", None)], file_name=later_name)
    assert (
        named_file.read_bytes()
        == read_feed_bytes(tmp_path / "feed" / PARTS)
        == b"A\tB\r\nnew\t\r\n"
    )
    named_file.rename(tmp_path / "picked-up.txt")
    export([("newer", None)], file_name=later_name)
    assert not named_file.exists()


@pytest.mark.parametrize("writer", ["_write_one_file", "_replace_parts"])
def test_task_failure_leaves_previous_feed_intact(
    export, tmp_path, monkeypatch, writer
):
    named_file = Path(export([("old", None)], file_name="feed.txt").path)
    original_writer = getattr(feeds, writer)
    failing_expr = F.expr("if(is_header, line, raise_error('stop'))")
    monkeypatch.setattr(
        feeds,
        writer,
        lambda df, dest: original_writer(df.withColumn("line", failing_expr), dest),
    )
    with pytest.raises(PySparkException):
        export([("new", None)], file_name="feed.txt")
    assert (
        named_file.read_bytes()
        == read_feed_bytes(tmp_path / "feed" / PARTS)
        == b"A\tB\r\nold\t\r\n"
    )


def test_line_limit_counts_bytes_including_line_terminator(export):
    longest_value = "é" * ((MAX_LINE_BYTES - 3) // 2)
    delivery = export([(longest_value, None), (longest_value, "x")])
    assert to_multiset(delivery.lines) == to_multiset(
        [(True, "A\tB"), (False, f"{longest_value}\t")]
    )
    assert to_multiset(delivery.rejected) == to_multiset([(f"{longest_value}\tx",)])


def test_strict_export_fails_before_modifying_feed(export):
    path = export([("a", "b")]).path
    with pytest.raises(LineTooLongError):
        export([("x" * MAX_LINE_BYTES, None)], strict=True)
    assert read_feed_bytes(path) == b"A\tB\r\na\tb\r\n"


def test_path_error_includes_invalid_folder(export, tmp_path):
    (tmp_path / "file").touch()
    for folder in (
        str(tmp_path / "file"),
        str(tmp_path / "file" / "below"),
        "nowhere://feed",
        "",
    ):
        with pytest.raises(PathError, match=re.escape(f"'{folder}'")):
            export([], folder=folder)


def test_malformed_records_are_quarantined_with_field_count(spark, export, tmp_path):
    path = export([(" ", None), ("x\ty", "z"), ("cut\r\nA", "B")]).path
    loaded_df = read_feed(spark, path, TSV_LAYOUT, str(tmp_path / "broken"))
    assert to_multiset(loaded_df) == to_multiset([(" ", None), ("A", "B")])
    quarantined_df = spark.read.parquet(str(tmp_path / "broken" / "records"))
    assert to_multiset(quarantined_df) == to_multiset([("x\ty\tz", 3), ("cut", 1)])


def test_quoted_fields_allow_commas_and_backslashes_but_not_quotes(
    spark, export, tmp_path
):
    valid_rows = [(",", "a,b\\"), (None, "two\nlines")]
    path = export(
        [*valid_rows, ('say "hi"', "x"), ('a","b', "x")], QUOTED_CSV_LAYOUT
    ).path
    assert to_multiset(
        read_feed(spark, path, QUOTED_CSV_LAYOUT, str(tmp_path / "broken"))
    ) == to_multiset(valid_rows)


@pytest.mark.parametrize(
    ("layout", "expected"), [(TSV_LAYOUT, 'a b  c"d'), (QUOTED_CSV_LAYOUT, "a\tb  c d")]
)
def test_sanitized_values_round_trip(spark, export, tmp_path, layout, expected):
    path = export([('a\tb\r\nc"d', None)], layout, sanitize=True).path
    assert to_multiset(
        read_feed(spark, path, layout, str(tmp_path / "broken"))
    ) == to_multiset([(expected, None)])


def test_read_feed_rejects_mismatched_header(spark, export, tmp_path):
    with pytest.raises(HeaderError):
        read_feed(spark, export([]).path, QUOTED_CSV_LAYOUT, str(tmp_path / "broken"))
