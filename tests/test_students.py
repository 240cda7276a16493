"""Tests for student feed entry points and business rules, with one synthetic student per rule."""

import logging
from collections import defaultdict
from datetime import date, datetime

import pytest

from rosterfeed import Sources
from rosterfeed.errors import StepError
from rosterfeed.plans.students import feed
from rosterfeed.plans.students.population import LISTED_PROGRAMS, latest_curriculum
from rosterfeed.plans.students.roster import refresh_student_table, student_roster
from tests.support import to_multiset, read_feed_bytes, write_tables

MAY = datetime(2025, 5, 1)
JUNE = datetime(2025, 6, 1)
CODES = [
    {"kind": "CURRENT_TERM", "code": "202530"},
    {"kind": "ETHN", "code": "E1", "title": "One"},
    {"kind": "PROGRAM", "code": "BS-ARET"},
    {"kind": "PROGRAM", "code": "MA-COUT", "title": " "},
]


def make_student(pidm, **overrides):
    """Build source rows for an eligible student. `overrides` lists per-row overrides by table."""
    defaults = {
        "curricula": dict(
            seqno=9, program_code="BS-ARET", activity_date=MAY, cact_code="ACTIVE"
        ),
        "student_terms": {"term_code_eff": "202530", "stst_code": "AS"},
        "persons": {
            "udc_id": f"sso{pidm}",
            "ethn_code": "E1",
            "birth_date": datetime(2001, 3, 7),
        },
        "person_names": {
            "public_id": f"0{pidm}",
            "first_name": "Jo",
            "last_name": "Doe,Jr",
        },
    }
    return {
        table: [
            {"pidm": pidm} | defaults.get(table, {}) | row
            for row in overrides.get(table, [{}])
        ]
        for table in defaults | overrides
    }


def build_student_tables(*students):
    tables = defaultdict(list, code_values=CODES)
    for records in students:
        for name, rows in records.items():
            tables[name] += rows
    return tables


def make_cell_phone(area_code, activity_date, status=None):
    phone = {"kind": "PHONE", "tele_code": "CEL", "phone_number": "0100123"}
    return phone | {
        "phone_area": area_code,
        "activity_date": activity_date,
        "status_ind": status,
    }


def make_email(address):
    return {
        "kind": "EMAIL",
        "status_ind": "A",
        "preferred_ind": "Y",
        "email_address": address,
    }


TENTH_SEQNO_PROGRAM = {"seqno": 10, "program_code": "MA-COUT"}
MIXED_ADDRESSES = [
    {"atyp_code": "LL", "seqno": 1, "street_line1": "1 Elm St"},
    {"atyp_code": "MA", "seqno": 1, "street_line1": "2 Oak St", "city": "Ayr"},
    {"atyp_code": "MA", "seqno": 2, "city": "Ely", "status_ind": "I"},
]

# Maps each rule to (source overrides, roster column, expected values across the student's rows).
RULE_CASES = {
    "a record before the term is not enough": (
        {"student_terms": [{"term_code_eff": "202520"}]},
        "pidm",
        [],
    ),
    "a later inactive record hides an active one": (
        {"student_terms": [{}, {"term_code_eff": "202610", "stst_code": "WD"}]},
        "pidm",
        [],
    ),
    "on one day sequence 10 beats 9": (
        {"curricula": [{}, TENTH_SEQNO_PROGRAM]},
        "program_code",
        ["MA-COUT"],
    ),
    "newer inactive or unlisted curricula hide nothing": (
        {
            "curricula": [
                {},
                TENTH_SEQNO_PROGRAM | {"cact_code": "INACTIVE"},
                TENTH_SEQNO_PROGRAM | {"program_code": "BS-X"},
            ]
        },
        "program_code",
        ["BS-ARET"],
    ),
    "an inactive curriculum on the winning version counts": (
        {"curricula": [{}, {"program_code": "MA-COUT", "cact_code": "REMOVED"}]},
        "program_code",
        ["BS-ARET", "MA-COUT"],
    ),
    "an ethnicity is required": ({"persons": [{"ethn_code": None}]}, "pidm", []),
    "a sign-on id is required": ({"persons": [{"udc_id": ""}]}, "pidm", []),
    "a known program is required": (
        {"curricula": [{"program_code": "BA-ARET"}]},
        "pidm",
        [],
    ),
    "a preferred name is used": (
        {"persons": [{"pref_first_name": "J"}]},
        "first_name",
        ["J"],
    ),
    "unless it is empty": (
        {"persons": [{"pref_first_name": ""}]},
        "first_name",
        ["Jo"],
    ),
    "each preferred e-mail gives a row": (
        {"contacts": [make_email(f"{name}@example.org") for name in "aAb"]},
        "email",
        ["a@example.org", "b@example.org"],
    ),
    "an undated phone beats a dated one": (
        {"contacts": [make_cell_phone("555", JUNE), make_cell_phone("556", None)]},
        "cell_phone",
        ["556-010-0123"],
    ),
    "a newer inactive phone hides nothing": (
        {"contacts": [make_cell_phone("555", JUNE, "I"), make_cell_phone("556", MAY)]},
        "cell_phone",
        ["556-010-0123"],
    ),
    "the local street comes first": (
        {"addresses": MIXED_ADDRESSES},
        "mailing_street1",
        ["1 Elm St"],
    ),
    "and the city falls back on its own": (
        {"addresses": MIXED_ADDRESSES},
        "mailing_city",
        ["Ayr"],
    ),
    "an unknown graduation year is to be decided": ({}, "grad_year", ["TBD"]),
}


@pytest.fixture(scope="module")
def roster(spark, tmp_path_factory):
    students = (
        make_student(pidm, **rule[0]) for pidm, rule in enumerate(RULE_CASES.values())
    )
    folder = write_tables(
        tmp_path_factory.mktemp("students"), build_student_tables(*students)
    )
    return student_roster(Sources.from_folder(spark, folder), "202530").collect()


@pytest.mark.parametrize("rule", RULE_CASES)
def test_roster_applies_business_rule(roster, rule):
    _, column, expected = RULE_CASES[rule]
    assert (
        sorted(
            row[column] for row in roster if row.pidm == list(RULE_CASES).index(rule)
        )
        == expected
    )


# Program codes expected by the downstream consumer.
EXPECTED_PROGRAMS = """
    BA-ARET BA-CHET BA-ECCT BA-ECHT BA-ECST BA-EHIT BA-ELET BA-EMIT BA-ENGT BA-ESCT BA-ESIT BA-ESPT
    BA-GERT BA-JOUT BA-LATT BA-LSCT BA-MATT BA-MLFT BA-MLJT BA-MLST BA-PEHT BA-PHYT BA-SOST BA-THET
    BME-MUET
    BS-ARET BS-CHET BS-ECCT BS-ECHT BS-ECST BS-EHIT BS-ELET BS-EMIT BS-ENGT BS-ESCT BS-ESIT BS-ESPT
    BS-FRNT BS-GERT BS-JOUT BS-LATT BS-LSCT BS-MATT BS-MLFT BS-MLJT BS-MLST BS-PEHT BS-PHYT BS-SOST
    BS-THET LIC-ECTT LIC-ETTT LIC-MUIT LIC-STTT MA-COUT MA-SEDT
""".split()


def test_listed_programs_match_expected_codes():
    assert len(EXPECTED_PROGRAMS) == 56
    assert sorted(LISTED_PROGRAMS) == EXPECTED_PROGRAMS


def test_lexical_ordering_selects_seqno_9_over_10(make_sources):
    sources = make_sources(**make_student(1, curricula=[{}, TENTH_SEQNO_PROGRAM]))
    assert to_multiset(
        latest_curriculum(sources, lexical=True), "seqno"
    ) == to_multiset([(9,)])


def test_current_term_feed_round_trip(spark, make_sources, table, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "rosterfeed"):
        feed.build_student_table(
            make_sources(**build_student_tables(make_student(1))), table
        )
    assert all(
        text in caplog.text for text in ("started at", "term 202530", "ended at")
    )

    folder = str(tmp_path / "feed")
    assert read_feed_bytes(feed.export_student_feed(table, folder).path).split(b"\r\n")[
        1:
    ] == [
        b'"01","Jo","Doe Jr","","07-MAR-01","One","sso1","","null","N/A","N/A","TBD","BS-ARET",'
        b'"null","No LL, MA, or PM address","null","","",""',
        b"",
    ]

    format_options = {
        "labels": [f"c{n}" for n in range(19)],
        "date_format": "yyyy-MM-dd",
    }
    path = feed.export_student_feed(table, folder, **format_options).path
    assert read_feed_bytes(path).startswith(
        b'"c0","c1",'
    ) and b'"2001-03-07"' in read_feed_bytes(path)
    loaded_df = feed.read_student_feed(
        spark, path, str(tmp_path / "broken"), 2025, **format_options
    )
    assert to_multiset(
        loaded_df, "date_of_birth", "phone", "grad_year", "mailing_street1"
    ) == to_multiset([(date(2001, 3, 7), None, None, None)])


def test_build_without_term_reports_failed_step(make_sources, table):
    with pytest.raises(StepError, match="build student roster.*CURRENT_TERM"):
        feed.build_student_table(make_sources(), table)
    assert not table.exists()


def test_incremental_refresh_matches_full_build_and_is_idempotent(make_sources, table):
    initial_students = [
        make_student(1, curricula=[]),
        make_student(2),
        make_student(3),
        make_student(4),
        make_student(5),
    ]
    feed.build_student_table(
        make_sources(**build_student_tables(*initial_students)), table
    )
    updated_students = [
        make_student(1),
        make_student(
            2, contacts=[make_email("a@example.org"), make_email("b@example.org")]
        ),
        make_student(
            3, curricula=[{}, TENTH_SEQNO_PROGRAM | {"program_code": "BA-ARET"}]
        ),
        make_student(4, contacts=[make_cell_phone("555", JUNE, "I")]),
        make_student(5),
    ]
    sources = make_sources(**build_student_tables(*updated_students))
    incoming_dfs = [
        sources.raw("contacts"),
        sources.raw("curricula").filter("pidm < 4"),
    ]

    changes_df = refresh_student_table(sources, table, incoming_dfs)
    assert to_multiset(changes_df) == to_multiset(
        [(1, "insert", 0, 1), (2, "update", 1, 2), (3, "delete", 1, 0)]
    )
    assert refresh_student_table(sources, table, incoming_dfs).isEmpty()
    assert to_multiset(table.read()) == to_multiset(student_roster(sources, "202530"))
    with pytest.raises(StepError, match="no roster of term 202610"):
        refresh_student_table(sources, table, incoming_dfs, "202610")
