import re
import shutil
from datetime import datetime

import pytest

from rosterfeed import StoredTable
from rosterfeed.cli import main
from rosterfeed.plans.delivery.settings import EXAMPLE_SETTINGS
from rosterfeed.plans.history.sql import MONTHLY_HEADCOUNT
from rosterfeed.plans.ledger.sql import FULFILLED_LEDGER
from rosterfeed.plans.students.sql import ACTIVE_STUDENTS, STUDENT_FEED_LINES
from rosterfeed.plans.workforce.sql import JOBS_IN_EFFECT, WORKFORCE_FEED_LINES
from rosterfeed.streaming.jobs import read_job_snapshot
from tests.support import (
    assert_matches_sql,
    to_multiset,
    run_sql,
    get_sample_data_path,
    write_tables,
)


@pytest.fixture
def sources():
    return get_sample_data_path("sf0.001")


@pytest.fixture
def call(spark, sources, tmp_path):
    def run_cli(command):
        return main(
            [arg.format(sources=sources, out=tmp_path) for arg in command.split()]
        )

    return run_cli


def assert_file_matches_sql(path, sources, sql):
    expected_header, *expected_lines = (
        line for _, line in sorted(run_sql(sources, sql)[1], reverse=True)
    )
    header, *records = path.read_bytes().decode().split("\r\n")
    assert header == expected_header
    assert sorted(records) == sorted(
        "".join(f"{line}\r\n" for line in expected_lines).split("\r\n")
    )


def test_workforce_run(call, sources, tmp_path):
    command = "workforce-run --sources {sources} --table {out}/roster --feed {out}"
    assert call(f"{command} --as-of 2025-10-01 --file-name workforce.txt") == 0
    assert_file_matches_sql(tmp_path / "workforce.txt", sources, WORKFORCE_FEED_LINES)
    assert call(f"{command} --resume") == 0
    assert len(list(tmp_path.glob("roster/commits/*.json"))) == 1
    assert_file_matches_sql(tmp_path / "workforce.txt", sources, WORKFORCE_FEED_LINES)


def test_student_build_then_export(call, sources, tmp_path):
    export_command = (
        "student-export --table {out}/roster --feed {out} --file-name students.csv"
    )
    assert call(export_command) == 1
    assert call("student-build --sources {sources} --table {out}/roster") == 0
    assert (
        call(
            "student-refresh --sources {sources} --table {out}/roster --since 2025-01-01"
        )
        == 0
    )
    assert call(export_command) == 0
    assert_file_matches_sql(tmp_path / "students.csv", sources, STUDENT_FEED_LINES)


def test_ledger_batch_is_idempotent(spark, call, sources, tmp_path):
    for _ in range(2):
        assert (
            call("ledger-register --sources {sources} --table {out} --batch monday")
            == 0
        )
        assert call("ledger-fulfil --sources {sources} --table {out}") == 0
    assert_matches_sql(
        StoredTable(spark, str(tmp_path)).read(), sources, FULFILLED_LEDGER
    )


def test_query_uses_current_term(spark, call, sources, tmp_path):
    assert call("query active_students --sources {sources} --output {out}/result") == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), sources, ACTIVE_STUDENTS
    )


def test_stream_processes_available_files(spark, call, sources, tmp_path):
    (tmp_path / "in").mkdir()
    shutil.copy(f"{sources}/jobs.parquet", tmp_path / "in")
    command = (
        "stream job-snapshot --sources {sources} --arrivals {out}/in --table {out}/jobs"
    )
    assert call(command + " --checkpoint {out}/progress --as-of 2025-10-01") == 0
    assert call(command + " --checkpoint {out}/progress") == 0
    snapshot_df = read_job_snapshot(StoredTable(spark, f"{tmp_path}/jobs"))
    assert_matches_sql(snapshot_df, sources, JOBS_IN_EFFECT)


def test_headcount_can_be_written_incrementally(spark, call, sources, tmp_path):
    command = "headcount --sources {sources} --output {out}"
    assert call(f"{command} --since 2025-07-01 --as-of 2025-09-01") == 0
    assert call(f"{command} --since 2025-09-01 --as-of 2025-10-01") == 0
    stored_df = spark.read.parquet(str(tmp_path)).selectExpr(
        "month_start", "* EXCEPT (month_start)"
    )
    expected_sql = f"FROM ({MONTHLY_HEADCOUNT}) WHERE month_start >= '2025-07-01'"
    assert_matches_sql(stored_df, sources, expected_sql)


def test_ledger_check_and_fetch_reflect_register_and_fulfil(spark, call, tmp_path):
    """The state and token are synthetic."""
    base_call = {
        "called_at": datetime(2025, 10, 1),
        "state_code": "a",
        "access_token": "made-up",
    }
    call_types = enumerate(["register", "check", "fulfil"])
    calls = [
        base_call | {"call_id": call_id, "call_type": call_type}
        for call_id, call_type in call_types
    ]
    folder = write_tables(tmp_path / "sources", {"ledger_calls": calls})
    for stage in ("register", "check --batch before", "fulfil", "check --batch after"):
        assert call(f"ledger-{stage} --sources {folder} --table {{out}}/ledger") == 0
    assert (
        call(
            "ledger-fetch --table {out}/ledger --as-of 2025-10-01 --output {out}/token"
        )
        == 0
    )
    verdicts_df = StoredTable(spark, f"{tmp_path}/ledger/verdicts").read()
    assert to_multiset(verdicts_df, "pending_rows", "verdict") == to_multiset(
        [(1, "Valid"), (0, "Invalid")]
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/token")) == to_multiset(
        [(1, "made-up")]
    )


def test_daily_run_is_idempotent_and_deletes_purged_tokens_from_disk(
    spark, call, tmp_path
):
    """The states and tokens are synthetic."""
    stale_grant = {
        "state_code": "a",
        "entered_dt": datetime(2025, 1, 1),
        "access_token": "purged",
    }
    base_call = {
        "called_at": datetime(2025, 10, 1, 12),
        "state_code": "b",
        "access_token": "new",
    }
    calls = [
        base_call | {"call_id": n, "call_type": k}
        for n, k in enumerate(["register", "fulfil"])
    ]
    folder = write_tables(
        tmp_path / "sources", {"grant_ledger": [stale_grant], "ledger_calls": calls}
    )
    for _ in range(2):
        assert (
            call(f"ledger-daily --sources {folder} --table {{out}}/ledger --expire")
            == 0
        )
    days_df = StoredTable(spark, f"{tmp_path}/ledger/days").read()
    assert to_multiset(days_df.drop("batch_day")) == to_multiset(
        [(1, 0, 0, 1, 1, 1, 1, "new")]
    )
    on_disk_df = spark.read.parquet(f"{tmp_path}/ledger/data", recursiveFileLookup=True)
    assert to_multiset(on_disk_df, "access_token") == to_multiset([("new",)])
    assert call("unused-folders --table {out}/ledger") == 0


def test_student_commands_apply_settings(call, tmp_path):
    common_args = f"--table {{out}}/roster --settings {EXAMPLE_SETTINGS}"
    assert call(f"student-build --sources {{sources}} {common_args}") == 0
    assert call(f"student-export --feed {{out}} {common_args}") == 0
    feed = (tmp_path / "students.csv").read_text()
    assert feed.startswith('"Campus ID","First Name"')
    assert re.search(r'"\d{4}-\d\d-\d\d"', feed) and '"LIC-' not in feed


@pytest.mark.parametrize(
    "text",
    [
        "[staff]",
        "workforce = 3",
        "[students]\ncolour = 'red'",
        "[students]\nversion_order = 'random'",
        "[students]\ndate_format = 'YYYY-DD'",
        "[students]\nfile_name = '../students.csv'",
        "[students.labels]\nshoe_size = 'Shoes'",
        "[workforce]\nstatuses = 'A'",
        "[workforce",
    ],
)
def test_invalid_settings_are_rejected_before_writing(call, tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    assert (
        call(
            "deliver --sources {sources} --output {out}/to --settings {out}/settings.toml"
        )
        == 1
    )
    assert not (tmp_path / "to").exists()
