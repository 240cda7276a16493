"""Tests for source tables, stored tables and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rosterfeed import Sources
from rosterfeed.errors import PathError, SchemaError, TableError, TermError
from rosterfeed.sources import scratch, tables
from rosterfeed.sources.tables import Batch, StoredTable
from rosterfeed.streaming.runner import Schedule, await_termination, read_stream, start
from tests.support import to_multiset, make_df, write_table

ROWS_SCHEMA = "k int, v string"


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (lambda df: df.drop("sex"), "sex should be string but is missing"),
        (
            lambda df: df.withColumn("pidm", F.lit(1)),
            "pidm should be bigint but is int",
        ),
    ],
)
def test_source_schema_mismatch_raises(spark, make_sources, tmp_path, change, message):
    persons_df = make_sources(persons=[{"pidm": 1}]).raw("persons")
    change(persons_df).write.parquet(str(tmp_path / "persons.parquet"))
    with pytest.raises(SchemaError, match=f"table persons: {message}"):
        Sources.from_folder(spark, str(tmp_path)).table("persons")


def write_names_file(folder, file_index, column=None, stored_as=None):
    """Write one person_names file, optionally dropping `column` or casting it to `stored_as`."""
    path = folder / f"file {file_index}.parquet"
    write_table(path, "person_names", [{"pidm": file_index, "change_ind": "1"}])
    if column:
        original = pq.read_table(path)
        remaining = original.drop_columns(column)
        modified = (
            remaining.append_column(column, original[column].cast(stored_as))
            if stored_as
            else remaining
        )
        pq.write_table(modified, path)


SCHEMA_MISMATCH_CASES = [
    ("change_ind", None),
    ("activity_date", None),
    ("pidm", None),
    ("change_ind", pa.int64()),
]


@pytest.mark.parametrize(
    ("column", "stored_as"), [*SCHEMA_MISMATCH_CASES, ("pidm", pa.int32())]
)
def test_validates_schema_of_every_source_file(spark, tmp_path, column, stored_as):
    for file_index in range(5):
        write_names_file(tmp_path / "person_names.parquet", file_index)
    write_names_file(tmp_path / "person_names.parquet", 3, column, stored_as)
    with pytest.raises(SchemaError, match=f"{column} should be .*/file 3.parquet'"):
        Sources.from_folder(spark, str(tmp_path)).table("person_names")


@pytest.mark.parametrize(("column", "stored_as"), SCHEMA_MISMATCH_CASES)
def test_schema_mismatch_fails_stream_before_processing_batch(
    spark, tmp_path, column, stored_as
):
    write_names_file(tmp_path / "in", 0)
    stream = read_stream(spark, "person_names", str(tmp_path / "in"))
    processed_batches = []
    write_names_file(tmp_path / "in", 1, column, stored_as)
    with pytest.raises(SchemaError, match="1.parquet"):
        await_termination(
            start(
                stream,
                lambda _, batch: processed_batches.append(batch),
                Schedule(f"{tmp_path}/done"),
            )
        )
    assert not processed_batches


def test_source_allows_partitioning_and_extra_columns(spark, make_sources, tmp_path):
    df = make_sources(registrations=[{"pidm": 1, "term_code": "202530"}]).raw(
        "registrations"
    )
    path = str(tmp_path / "registrations.parquet")
    df.withColumn("extra", F.lit(1)).write.parquet(path, partitionBy="term_code")
    assert to_multiset(
        Sources.from_folder(spark, str(tmp_path)).table("registrations")
    ) == to_multiset(df)


def test_reads_sources_from_database_views(spark, make_sources):
    persons_df = make_sources(persons=[{"pidm": 1, "sex": ""}]).raw("persons")
    persons_df.createOrReplaceGlobalTempView("persons")
    result_df = Sources.from_database(spark, "global_temp").table("persons")
    assert to_multiset(result_df, "pidm", "sex") == to_multiset([(1, None)])


@pytest.mark.parametrize("terms", [[], ["202530"], ["202530", "202610"]])
def test_resolve_term_requires_explicit_or_unique_current_term(make_sources, terms):
    sources = make_sources(
        code_values=[{"kind": "CURRENT_TERM", "code": term} for term in terms]
    )
    assert sources.resolve_term("201810") == "201810"
    if len(terms) == 1:
        assert sources.resolve_term() == terms[0]
    else:
        with pytest.raises(TermError):
            sources.resolve_term()


def test_replace_can_read_from_target_table(spark, table):
    with pytest.raises(TableError):
        table.read()
    table.replace(make_df(spark, ROWS_SCHEMA, [(1, "a"), (2, "b")]))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("k = 2"))
    assert to_multiset(table.read()) == to_multiset([(2, "b")])
    assert snapshot_df.count() == 2
    assert len(table.unused_folders()) == 1


@pytest.mark.parametrize("change", ["replace", "append", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, table, change):
    table.replace(make_df(spark, ROWS_SCHEMA, [(1, "a"), (2, "b")]))
    failing_df = table.read().withColumn(
        "v", F.expr("if(k = 2, raise_error('stop'), 'new')")
    )
    with pytest.raises(PySparkException):
        getattr(table, change)(failing_df, *([["k"]] if change == "upsert" else []))
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "b")])


def read_all_data_files(table):
    """Read every data file in the table's folder, including unreferenced files."""
    return table.spark.read.parquet(f"{table.path}/data", recursiveFileLookup=True)


def test_batch_retry_is_idempotent_after_later_commits(spark, table):
    for name in ("first", "first", "second", "first"):
        table.append(make_df(spark, ROWS_SCHEMA, [(1, name)]), Batch(name))
        table.replace(table.read())
    assert to_multiset(table.read()) == to_multiset([(1, "first"), (1, "second")])


def test_appends_leave_no_duplicate_rows_in_data_files(spark, table, monkeypatch):
    def append_batch(batch_id):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            Batch("stream", batch_id),
        )

    append_batch(0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tables.CommitLog, "add", lambda *_: 1 / 0)
        append_batch(1)
    initial_files = set(table.read().inputFiles())
    for batch_id in [*range(2 * tables.MAX_PATCHES), 3]:
        append_batch(batch_id)
    assert (
        to_multiset(read_all_data_files(table))
        == to_multiset(table.read())
        == to_multiset(spark.range(2 * tables.MAX_PATCHES))
    )
    assert initial_files <= set(table.read().inputFiles())


def test_small_upserts_do_not_rewrite_large_table(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PATCHES", 2)
    table.replace(
        spark.range(100_000).selectExpr("cast(id AS int) AS k", "md5(string(id)) AS v")
    )
    base_files = set(table.read().inputFiles())
    expected = {}
    for key, values in [
        (1, "a"),
        (2, ""),
        (1, "bb"),
        (3, "c"),
        (3, ""),
        (2, "d"),
        (4, ""),
    ]:
        updates_df = make_df(spark, ROWS_SCHEMA, [(key, value) for value in values])
        table.upsert(
            updates_df,
            ["k"],
            delete=make_df(spark, "k int", [] if values else [(key,)]),
        )
        expected[key] = values
    changed_df = table.read().filter(F.col("k").isin(*expected))
    assert to_multiset(changed_df) == to_multiset(
        (k, v) for k, values in expected.items() for v in values
    )
    assert base_files <= set(table.read().inputFiles())
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3


def test_expire_deletes_own_superseded_folders_and_reports_others(spark, table):
    """The tokens are synthetic test data."""
    previous_writer = StoredTable(spark, table.path)
    previous_writer.replace(make_df(spark, ROWS_SCHEMA, [(0, "earlier token")]))
    table.replace(make_df(spark, ROWS_SCHEMA, [(1, "purged token"), (2, "live token")]))
    table.replace(table.read().filter("k = 2"))
    assert len(table.expire()) == 1
    assert to_multiset(read_all_data_files(table)) == to_multiset(
        [(0, "earlier token"), (2, "live token")]
    )
    assert previous_writer.expire() == []
    assert to_multiset(read_all_data_files(table)) == to_multiset([(2, "live token")])


def test_upsert_replaces_and_deletes_by_key_across_compaction(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PATCHES", 3)
    expected = {}
    for change in [
        {1: "aa", 2: "b", 3: "c"},
        {1: "d", 2: ""},
        {2: "ee", 1: ""},
        {4: "f"},
        {3: ""},
    ]:
        updates_df = make_df(
            spark, ROWS_SCHEMA, [(k, v) for k, values in change.items() for v in values]
        )
        delete_keys_df = make_df(
            spark, "k int", [(k,) for k, values in change.items() if not values]
        )
        table.upsert(updates_df, ["k"], delete=delete_keys_df)
        expected |= change
        assert to_multiset(table.read()) == to_multiset(
            (k, v) for k, values in expected.items() for v in values
        )
    assert len(table.unused_folders()) == 5


def test_upsert_rejects_mismatched_schema_or_key_columns(spark, table):
    df = make_df(spark, ROWS_SCHEMA, [(1, "a")])
    table.replace(df)
    table.upsert(df, ["k"])
    with pytest.raises(TableError):
        table.upsert(df.drop("v"), ["k"])
    with pytest.raises(TableError):
        table.upsert(df, ["v"])


def test_commit_log_rejects_conflicting_commit(spark, tmp_path):
    commit_log = tables.CommitLog(spark, str(tmp_path))
    commit_log.add({"by": "first"}, None)
    with pytest.raises(TableError):
        commit_log.add({"by": "second"}, None)
    assert commit_log.latest()["by"] == "first"


def test_overwrites_only_specified_partitions_even_without_new_rows(spark, tmp_path):
    days = [date(2025, month, 1) for month in (1, 2, 3)]
    path = str(tmp_path / "days")
    tables.overwrite_day_partitions(
        make_df(spark, "v int, d date", [(0, d) for d in days]), path, "d", days
    )
    tables.overwrite_day_partitions(
        make_df(spark, "v int, d date", [(1, days[1])]), path, "d", days[1:]
    )
    assert to_multiset(spark.read.parquet(path)) == to_multiset(
        [(0, days[0]), (1, days[1])]
    )


def test_scratch_scope_removes_only_its_own_folder(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        inner_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_config(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(PathError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={scratch.CHECKPOINT_SETTING: "hdfs:///work"}
    )
    assert scratch.get_shared_folder(configured_spark) == "hdfs:///work"
