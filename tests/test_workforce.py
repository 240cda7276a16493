"""Tests for workforce feed entry points and business rules, with one synthetic employee per rule."""

from collections import defaultdict
from datetime import datetime

import pytest

from rosterfeed import Sources
from rosterfeed.errors import AmbiguousLookupError, StepError, TableError
from rosterfeed.plans.workforce import feed
from rosterfeed.plans.workforce.changes import merge_run_into_history
from rosterfeed.plans.workforce.roster import workforce_roster
from tests.support import to_multiset, read_feed_bytes, write_tables

JANUARY, JUNE, NOW, DECEMBER = (datetime(2025, month, 1) for month in (1, 6, 10, 12))
CODES = [
    {"kind": "CURRENT_TERM", "code": "202530"},
    {
        "kind": "ORGN",
        "code": "open",
        "title": "Arts",
        "eff_date": JANUARY,
        "nchg_date": DECEMBER,
    },
    {
        "kind": "ORGN",
        "code": "starts",
        "title": "New",
        "eff_date": NOW,
        "nchg_date": DECEMBER,
    },
    {"kind": "ORGN", "code": "ends", "eff_date": JANUARY, "nchg_date": NOW},
    {"kind": "ORGN", "code": "endless", "eff_date": JANUARY},
]


def make_employee(pidm, **overrides):
    """Build source rows for an eligible employee. `overrides` lists per-row overrides by table."""
    job_key = {"posn": "1", "suff": "00"}
    defaults = {
        "jobs": job_key
        | {"effective_date": JANUARY, "job_status": "A", "ecls_code": "FA"}
        | {"job_desc": f"{pidm}", "orgn_code_ts": "open"},
        "job_contracts": job_key | {"contract_type": "P"},
        "persons": {"udc_id": f"sso{pidm}", "empl_status": "A"},
        "person_names": {"public_id": f"0{pidm}", "last_name": "Doe"},
    }
    return {
        table: [
            {"pidm": pidm} | defaults.get(table, {}) | row
            for row in overrides.get(table, [{}])
        ]
        for table in defaults | overrides
    }


def make_email(address, **overrides):
    return {"kind": "EMAIL", "preferred_ind": "Y", "email_address": address} | overrides


def make_phone(seqno, primary_ind):
    phone_fields = {
        "phone_area": "555",
        "phone_number": f"010000{seqno}",
        "primary_ind": primary_ind,
    }
    return {"kind": "PHONE", "atyp_code": "MA", "addr_seqno": seqno} | phone_fields


TWO_JOBS = {"jobs": [{}, {"posn": "2", "orgn_code_ts": "starts"}]}
SECONDARY_JOB = {"posn": "2", "contract_type": "S"}
FOREIGN_ADDRESS = {"atyp_code": "MA", "seqno": 1, "stat_code": "NSW", "natn_code": "AU"}
STUDENT_TERM_RECORDS = [
    {"term_code_eff": term, "coll_code_1": term} for term in ("202410", "202610", None)
]

# Maps each rule to (source overrides, roster column, expected values across the employee's rows).
RULE_CASES = {
    "a version dated now is in effect, a later one is not": (
        {
            "jobs": [
                {},
                {"effective_date": NOW, "orgn_code_ts": "starts"},
                {"effective_date": DECEMBER, "job_status": "T"},
            ]
        },
        "department",
        ["New"],
    ),
    "an ended job is not revived by an older version": (
        {"jobs": [{}, {"effective_date": JUNE, "job_status": "T"}]},
        "department",
        [],
    ),
    "temporary staff on leave with benefits count": (
        {"jobs": [{"job_status": "B", "ecls_code": "TB"}]},
        "hr_code",
        ["Y"],
    ),
    "retirees and jobs without a class do not": (
        {"jobs": [{"ecls_code": "LR"}, {"ecls_code": None}, {"ecls_code": ""}]},
        "department",
        [],
    ),
    "a contract that ends now is over": (
        {"job_contracts": [{"end_date": NOW}]},
        "department",
        [],
    ),
    "an organisation that ends now, or has no end, is not valid": (
        {"jobs": [{"orgn_code_ts": "ends"}, {"orgn_code_ts": "endless"}]},
        "department",
        [],
    ),
    "a primary job hides a secondary one": (
        TWO_JOBS | {"job_contracts": [{}, SECONDARY_JOB]},
        "department",
        ["Arts"],
    ),
    "all secondary jobs count without a primary one": (
        TWO_JOBS | {"job_contracts": [{"contract_type": "S"}, SECONDARY_JOB]},
        "department",
        ["Arts", "New"],
    ),
    "without a sign-on id nothing is hidden": (
        TWO_JOBS | {"job_contracts": [{}, SECONDARY_JOB], "persons": [{"udc_id": ""}]},
        "department",
        ["Arts", "New"],
    ),
    "without a current name there is no sign-on id": (
        {"person_names": [{"change_ind": "N"}]},
        "pers_net_id",
        [None],
    ),
    "nor an employee flag": ({"person_names": []}, "hr_code", ["N"]),
    "a missing middle name is a space": ({}, "middle_name", [" "]),
    "a future student record gives the college": (
        {
            "student_terms": STUDENT_TERM_RECORDS,
            "registrations": [{"term_code": "202530", "rsts_code": "RE"}],
        },
        "college",
        ["202610"],
    ),
    "but not without a current registration": (
        {
            "student_terms": STUDENT_TERM_RECORDS,
            "registrations": [{"term_code": "202520", "rsts_code": "RE"}],
        },
        "college",
        [None],
    ),
    "an inactive or repeated preferred e-mail is used as it is": (
        {
            "contacts": [
                make_email("A@Example.org", status_ind="I"),
                make_email("A@Example.org"),
            ]
        },
        "primary_email",
        ["A@Example.org"],
    ),
    "different preferred e-mails fill nothing": (
        {"contacts": [make_email("a@example.org"), make_email(None)]},
        "primary_email",
        [None],
    ),
    "the emergency contact has the greatest priority": (
        {
            "contacts": [
                {"kind": "EMERGENCY", "priority": n, "last_name": f"No{n}"}
                for n in "12"
            ]
        },
        "emer_addr_name",
        ["No2, "],
    ),
    "no emergency contact gives no name": ({}, "emer_addr_name", [None]),
    "the primary phone of the latest address is used": (
        {"contacts": [make_phone(1, "Y"), make_phone(2, "Y")]},
        "perm_addr_phone",
        ["5550100002"],
    ),
    "a later phone that is not primary hides it": (
        {"contacts": [make_phone(1, "Y"), make_phone(2, "N")]},
        "perm_addr_phone",
        [None],
    ),
    "an inactive latest address hides older ones": (
        {
            "addresses": [
                FOREIGN_ADDRESS,
                FOREIGN_ADDRESS | {"seqno": 2, "status_ind": "I"},
            ]
        },
        "perm_addr_state",
        [None],
    ),
    "a foreign home state is recoded": (
        {
            "addresses": [
                FOREIGN_ADDRESS | {"stat_code": state} for state in ("NSW", "VIC")
            ]
        },
        "perm_addr_state",
        ["FC"],
    ),
    "a foreign work state is not": (
        {"addresses": [FOREIGN_ADDRESS | {"atyp_code": "EO"}]},
        "bill_addr_state",
        ["NSW"],
    ),
}


@pytest.fixture(scope="module")
def roster(spark, tmp_path_factory):
    tables = defaultdict(list, code_values=CODES)
    for pidm, (overrides, _, _) in enumerate(RULE_CASES.values()):
        for name, rows in make_employee(pidm, **overrides).items():
            tables[name] += rows
    folder = write_tables(tmp_path_factory.mktemp("workforce"), tables)
    return workforce_roster(Sources.from_folder(spark, folder), NOW, "202530").collect()


@pytest.mark.parametrize("rule", RULE_CASES)
def test_roster_applies_business_rule(roster, rule):
    _, column, expected = RULE_CASES[rule]
    actual = [
        row[column] for row in roster if row.title == str(list(RULE_CASES).index(rule))
    ]
    assert sorted(actual) == expected


AMBIGUOUS_EMAILS = [make_email("a@example.org"), make_email("b@example.org")]


def test_strict_build_reports_ambiguous_lookup_and_skips_export(
    make_sources, table, tmp_path
):
    folder = str(tmp_path / "feed")
    valid_sources = make_sources(code_values=CODES, **make_employee(1))
    exported_bytes = read_feed_bytes(
        feed.run_workforce_feed(valid_sources, table, folder, NOW, strict=True).path
    )
    expected_line = b"sso1\tDoe\t\t \t\t1\tArts\t01" + b"\t" * 14 + b"Y"
    assert exported_bytes.split(b"\r\n")[1:] == [expected_line, b""]

    ambiguous_sources = make_sources(
        code_values=CODES, **make_employee(2, contacts=AMBIGUOUS_EMAILS)
    )
    with pytest.raises(
        StepError, match="build workforce roster.*email lookup.*id 02"
    ) as exc_info:
        feed.run_workforce_feed(ambiguous_sources, table, folder, NOW, strict=True)
    assert isinstance(exc_info.value.__cause__, AmbiguousLookupError)
    assert to_multiset(feed.conflicts_table(table).read()) == to_multiset(
        [("02", "email", 2)]
    )
    assert to_multiset(table.read(), "student_id") == to_multiset([("01",)])
    assert read_feed_bytes(f"{folder}/feed=parts") == exported_bytes


def test_resume_reuses_build_only_for_same_as_of_time(make_sources, table, tmp_path):
    feed.build_workforce_table(
        make_sources(code_values=CODES, **make_employee(1)), table, JUNE
    )
    updated_sources = make_sources(code_values=CODES, **make_employee(2))
    folder = str(tmp_path / "feed")
    for as_of, sso_id in ((JUNE, b"sso1"), (NOW, b"sso2")):
        delivery = feed.run_workforce_feed(
            updated_sources, table, folder, as_of, resume=True
        )
        assert [
            line[:4] for line in read_feed_bytes(delivery.path).splitlines()[1:]
        ] == [sso_id]


def test_strict_build_ignores_conflicts_outside_roster(make_sources, table):
    sources = make_sources(
        code_values=CODES, **make_employee(1, contacts=AMBIGUOUS_EMAILS, jobs=[])
    )
    assert feed.build_workforce_table(sources, table, NOW, strict=True).isEmpty()


def test_export_without_build_reports_failed_step(table, tmp_path):
    with pytest.raises(StepError, match="export workforce feed"):
        feed.export_workforce_feed(table, str(tmp_path / "feed"))


def test_history_merge_allows_latest_rerun_and_rejects_older_run(make_sources, table):
    sources = make_sources(
        code_values=CODES, **make_employee(1, job_contracts=[{"end_date": NOW}])
    )
    for as_of in (JUNE, JUNE, NOW, NOW):
        merge_run_into_history(sources, table, as_of)
    with pytest.raises(StepError) as exc_info:
        merge_run_into_history(sources, table, JUNE)
    assert isinstance(exc_info.value.__cause__, TableError)
    assert to_multiset(table.read(), "valid_from", "valid_to") == to_multiset(
        [(JUNE, NOW)]
    )
