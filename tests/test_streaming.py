"""Tests for streaming jobs using shuffled edge-case batches, a post-write failure and a restart."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rosterfeed import Sources, StoredTable
from rosterfeed.errors import TableError
from rosterfeed.operators.joins import build_pushdown_filter
from rosterfeed.plans.history.sql import JOB_DEPARTMENT_AT_EFFECT
from rosterfeed.plans.workforce.sql import JOBS_IN_EFFECT
from rosterfeed.streaming import contacts, jobs, ledger, registrations
from rosterfeed.streaming.journal import CallJournal
from rosterfeed.streaming.runner import Schedule, read_stream
from tests.ledger_by_hand import TOKEN_TTL, reference_apply_calls
from tests.odd_tables import NOW
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_final_plan,
    make_df,
    read_records,
    run_sql,
    write_table,
)

pytestmark = pytest.mark.usefixtures("hot_keys")


class FailsOnce(StoredTable):
    """A table that raises after committing its second batch, before the stream checkpoints it."""

    batches = 0

    def replace(self, rows, **options):
        super().replace(rows, **options)
        if "batch" in options:
            self._stored()

    def append(self, *args):
        super().append(*args)
        self._stored()

    def upsert(self, *args, **options):
        super().upsert(*args, **options)
        self._stored()

    def _stored(self):
        self.batches += 1
        if self.batches == 2:
            raise RuntimeError("stopped on purpose")


@pytest.fixture
def table(spark, tmp_path):
    return FailsOnce(spark, str(tmp_path / "table"))


@pytest.fixture
def side_table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "side"))


@pytest.fixture
def journal(spark, tmp_path):
    return CallJournal(spark, str(tmp_path / "journal"))


@pytest.fixture
def records(odd_folder):
    def read_normalized_records(table_name):
        rows = read_records(odd_folder, table_name)
        return [
            {key: None if value == "" else value for key, value in row.items()}
            for row in rows
        ]

    return read_normalized_records


@pytest.fixture
def run(spark, odd_folder, tmp_path):
    def run_with_restart(table_name, start_query):
        rows = read_records(odd_folder, table_name)
        random.Random(5).shuffle(rows)
        for file_index in range(3):
            write_table(
                tmp_path / "arrivals" / f"{file_index}.parquet",
                table_name,
                rows[file_index::3],
            )
        stream = read_stream(
            spark, table_name, str(tmp_path / "arrivals"), files_per_batch=1
        )
        config = Schedule(str(tmp_path / "progress"))
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            start_query(stream, config).awaitTermination()
        resumed_query = start_query(stream, config)
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]

    return run_with_restart


def test_job_snapshot(run, table, odd_folder):
    run(
        "jobs",
        lambda rows, config: jobs.maintain_job_snapshot(rows, table, NOW, config),
    )
    assert_matches_sql(jobs.read_job_snapshot(table), odd_folder, JOBS_IN_EFFECT)


def test_job_snapshot_rejects_changed_as_of_time(spark, side_table, tmp_path):
    (tmp_path / "arrivals").mkdir()
    stream = read_stream(spark, "jobs", str(tmp_path / "arrivals"))
    config = Schedule(str(tmp_path / "progress"))
    jobs.maintain_job_snapshot(stream, side_table, NOW, config).awaitTermination()
    assert jobs.read_job_snapshot(side_table).isEmpty()
    with pytest.raises(TableError):
        jobs.maintain_job_snapshot(stream, side_table, NOW + timedelta(days=1), config)


def test_job_changes(spark, run, table, side_table, odd_folder, records):
    sources = Sources.from_folder(spark, odd_folder)
    run(
        "jobs",
        lambda rows, config: jobs.send_job_changes(
            rows, sources, table, side_table, config
        ),
    )

    current_name_pidms = {
        row["pidm"] for row in records("person_names") if row["change_ind"] is None
    }
    sso_ids = {
        row["pidm"]: row["udc_id"]
        for row in records("persons")
        if row["pidm"] in current_name_pidms
    }
    departments = {
        row[:5]: row[5] for row in run_sql(odd_folder, JOB_DEPARTMENT_AT_EFFECT)[1]
    }
    changes = {
        tuple(row[name] for name in jobs.JOB_CHANGE_COLUMNS) for row in records("jobs")
    }
    rejected = {change for change in changes if None in change[:4]}
    assert to_multiset(side_table.read()) == to_multiset(rejected)
    assert to_multiset(table.read()) == to_multiset(
        (*change, sso_ids.get(change[0]), departments.get((*change[:4], change[6])))
        for change in changes - rejected
    )


def test_latest_contacts(run, table, records):
    run(
        "contacts",
        lambda rows, config: contacts.maintain_latest_contacts(rows, table, config),
    )

    candidates = defaultdict(list)
    for row in records("contacts"):
        if row["kind"] == "EMAIL" and row["status_ind"] == "A":
            code, values = row["emal_code"], [row["email_address"]]
            formatted = values[0] and values[0].lower()
        elif row["kind"] == "PHONE" and row["status_ind"] is None:
            code, values = row["tele_code"], [row["phone_area"], row["phone_number"]]
            number = values[1] or ""
            formatted = (
                f"{values[0]}-{number[:3]}-{number[3:7]}" if values[0] else "N/A"
            )
        else:
            continue
        activity_date = row["activity_date"]
        sort_key = (
            NOW - activity_date if activity_date else timedelta.min,
            [(v is None, v or "") for v in values],
        )
        candidates[row["pidm"], row["kind"], code].append(
            (sort_key, formatted, activity_date)
        )
    expected = [(*key, *min(rows)[1:]) for key, rows in candidates.items() if key[2]]
    assert to_multiset(table.read()) == to_multiset(expected)


def test_daily_activity(run, table, records):
    run(
        "registrations",
        lambda rows, config: registrations.maintain_daily_activity(rows, table, config),
    )

    daily_totals = defaultdict(lambda: [0, 0, 0, 0])
    for row in {tuple(row.values()): row for row in records("registrations")}.values():
        if row["term_code"] and (event_time := row["rsts_date"]):
            totals = daily_totals[event_time.date(), row["term_code"]]
            if (row["activity_date"] or event_time) - event_time > timedelta(days=7):
                totals[2] += 1
            elif row["rsts_code"] in ("AU", "FL", "RE", "RW"):
                totals[0] += 1
                totals[3] += row["credit_hr"] or 0
            else:
                totals[1] += 1
    assert to_multiset(table.read()) == to_multiset(
        (*key, *totals) for key, totals in daily_totals.items()
    )


def test_ledger(spark, run, table, journal, odd_folder, records):
    initial_df = Sources.from_folder(spark, odd_folder).table("grant_ledger")
    run(
        "ledger_calls",
        lambda rows, config: ledger.maintain_ledger(
            rows, initial_df, table, journal, config
        ),
    )
    _, expected = reference_apply_calls(
        records("grant_ledger"), records("ledger_calls"), purging=False
    )
    assert to_multiset(ledger.read_ledger(table)) == to_multiset(expected)


def test_late_register_call_retracts_token(spark, make_sources, journal, tmp_path):
    """The state code and token are synthetic test data."""
    initial_row = ("a", None, None, NOW)
    sources = make_sources(grant_ledger=[{"state_code": "a", "expire_dt": NOW}])
    ledger_table = StoredTable(spark, f"{tmp_path}/ledger")
    config = Schedule(f"{tmp_path}/progress")

    def process_call(call_id, call_type, called_at):
        call = dict(
            call_id=call_id, call_type=call_type, called_at=called_at, state_code="a"
        )
        path = tmp_path / "in" / f"{call_id}.parquet"
        write_table(path, "ledger_calls", [call | {"access_token": "made-up"}])
        stream = read_stream(spark, "ledger_calls", str(path.parent))
        initial_df = sources.table("grant_ledger")
        ledger.maintain_ledger(
            stream, initial_df, ledger_table, journal, config
        ).awaitTermination()
        return to_multiset(ledger.read_ledger(ledger_table))

    assert process_call(2, "fulfil", NOW) == to_multiset(
        [("a", None, "made-up", NOW + TOKEN_TTL)]
    )
    assert process_call(1, "register", NOW) == to_multiset(
        [initial_row, ("a", NOW, None, None)]
    )


def test_handshakes(run, table, journal, records):
    run(
        "ledger_calls",
        lambda rows, config: ledger.track_handshake_outcomes(
            rows, table, journal, config
        ),
    )

    calls = [call for call in records("ledger_calls") if call["state_code"]]
    grants = [
        call for call in calls if call["call_type"] == "fulfil" and call["access_token"]
    ]
    expected = set()
    for request in (call for call in calls if call["call_type"] == "register"):
        state, requested_at = request["state_code"], request["called_at"]
        grant_delays = [
            ((grant["called_at"] - requested_at).total_seconds(), grant["call_id"])
            for grant in grants
            if grant["state_code"] == state
        ]
        first_grant = min(
            (delay for delay in grant_delays if 0 <= delay[0] <= 600), default=None
        )
        outcome = (
            ("granted", first_grant[1], int(first_grant[0]))
            if first_grant
            else ("timed_out", None, None)
        )
        expected.add((request["call_id"], state, requested_at, *outcome))
    assert to_multiset(table.read()) == to_multiset(expected)


def test_journal_prunes_partitions_before_start_date(spark, journal):
    timestamps = [(NOW + timedelta(days=n),) for n in range(-3, 2)]
    calls_df = make_df(spark, "called_at timestamp_ntz", timestamps)
    journal.record(calls_df)
    recent_df = journal.since(NOW.date(), calls_df.schema)
    assert to_multiset(recent_df) == to_multiset([(NOW,), (NOW + timedelta(days=1),)])
    assert len(recent_df.inputFiles()) == 2
    assert "PartitionFilters: [isnotnull(call_day" in get_final_plan(recent_df)


def test_small_batch_key_filter_is_pushed_down_to_every_scan(spark, side_table):
    for size in (1_000, 10):
        side_table.upsert(spark.range(size), ["id"])
    plan = get_final_plan(
        side_table.read().filter(build_pushdown_filter(spark.range(7, 8), "id"))
    )
    assert plan.count("EqualTo(id,7)") == plan.count("FileScan") == 3
