"""Small random source tables dense in edge cases: ties, nulls, duplicates and boundary values.

All names, contact details and tokens are synthetic, and malformed values are intentional.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

NOW = datetime(2025, 10, 1)
TICK = timedelta(microseconds=1)
NUM_PEOPLE = 90
HOT_PIDM = 7
HOT_STATE = "default"

TIMES = [
    datetime(2019, 12, 31, 23, 59, 59),
    datetime(2021, 3, 14, 2, 30),
    datetime(2023, 2, 1),
    datetime(2025, 2, 1) + TICK,
    datetime(2025, 3, 1),
    datetime(2025, 6, 15, 8),
    datetime(2025, 6, 15, 20),
    datetime(2025, 9, 1),
    NOW - TICK,
    NOW,
    NOW + TICK,
    datetime(2026, 4, 1),
]
OPEN_END_DATE = datetime(2099, 12, 31)
TERMS = ["202410", "202520", "202530", "202530", "202530", "202610"]
PROGRAMS = ["BS-ARET", "BA-THET", "MA-COUT", "LIC-STTT", "BS-XXXX", "bs-aret"]
UNITS = [f"U{number}" for number in range(9)]
NAMES = [
    "Ada",
    "ADA ",
    "Adda",
    "Émile",
    "Doe,Jr",
    "Doe Jr",
    'A "B"',
    "x\\y",
    " ",
    "ナミ",
]
STREETS = [
    "1 Elm St",
    "1 ELM ST ",
    "2 Oak St",
    "3\tAsh",
    "4\r\nFir",
    "5\rYew\n",
    "UNKNOWN",
]
EMAILS = [f"{name}{n}@example.org" for name in ("a", "A", "É") for n in range(12)] + [
    " "
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate skewed tables: one person or state has about a third of each history's rows."""
    rng = random.Random(seed)
    all_pidms = list(range(NUM_PEOPLE))
    skewed_pidms = all_pidms + [HOT_PIDM] * (NUM_PEOPLE // 2)

    def sample_nullable(choices: list) -> object:
        draw = rng.random()
        if draw < 0.02 and isinstance(choices[0], str):
            return ""
        return None if draw < 0.05 else rng.choice(choices)

    def generate_rows(
        count: int, required: dict[str, list], **nullable: list
    ) -> list[dict]:
        rows = [
            {name: rng.choice(choices) for name, choices in required.items()}
            | {name: sample_nullable(choices) for name, choices in nullable.items()}
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 8)

    def assign_ids(rows: list[dict], id_column: str) -> list[dict]:
        return [row | {id_column: row_id} for row_id, row in enumerate(rows)]

    titles = ["Arts", "Arts ", "Law, East", 'The "Hub"', " "]
    codes = [
        {"kind": "CURRENT_TERM", "code": "202530"},
        *generate_rows(4, {"kind": ["ETHN"], "code": ["E1", "E2"]}, title=titles),
        *generate_rows(7, {"kind": ["PROGRAM"], "code": PROGRAMS[:3]}, title=titles),
        *generate_rows(
            30,
            {"kind": ["ORGN"], "code": UNITS},
            title=titles,
            eff_date=TIMES,
            nchg_date=TIMES + [OPEN_END_DATE] * 8,
            parent_code=UNITS,
        ),
    ]
    persons = generate_rows(
        NUM_PEOPLE - 14,
        {},
        udc_id=[f"S{number}" for number in range(NUM_PEOPLE)],
        pref_first_name=NAMES + [None] * 20,
        sex=["F", "M", " "],
        birth_date=[
            datetime(1901, 1, 1),
            datetime(2000, 2, 29, 13),
            datetime(1976, 2, 29),
        ],
        ethn_code=["E1", "E2"] * 4 + ["E9"],
        empl_status=["A", "A", "T"],
    )
    job_keys = {"posn": ["P1", "P2"], "suff": ["00", "01"]}
    states = [f"state{number}" for number in range(40)] + [HOT_STATE] * 20
    tokens = [f"made-up-{number}" for number in range(50)]
    timestamps = [
        NOW + timedelta(days=days, seconds=seconds)
        for days in (-31, -30, -29, -1, 0, 1, 2, 29, 30, 31, 61)
        for seconds in (0, 0.5, 600, 601, 85_536)
    ]
    calls = generate_rows(
        500,
        {
            "called_at": timestamps[20:],
            "logged_at": timestamps[20:],
            "call_type": ["register", "check", "fulfil", "fulfil", "fetch"] * 5
            + ["FETCH", ""],
        },
        state_code=states,
        access_token=tokens,
    )
    calls = assign_ids(calls, "call_id")
    return {
        "code_values": [
            dict(row) for row in dict.fromkeys(tuple(row.items()) for row in codes)
        ],
        "persons": assign_ids(persons, "pidm"),
        "person_names": generate_rows(
            270,
            {"pidm": all_pidms + [HOT_PIDM] * 20},
            public_id=[f"0{number}" for number in range(400)],
            first_name=NAMES,
            mi=["Q", " "],
            last_name=NAMES,
            change_ind=["N", "I", None, None, None],
            activity_date=TIMES,
        ),
        "contacts": generate_rows(
            700,
            {
                "pidm": skewed_pidms,
                "kind": ["EMAIL", "PHONE", "PHONE", "EMERGENCY", "FAX"],
            },
            status_ind=["A", "A", "I", None, None],
            activity_date=TIMES,
            email_address=EMAILS,
            emal_code=["ADMS", "CAMP"],
            preferred_ind=["Y", "N"],
            phone_area=["555", "55", " "],
            phone_number=["0100123", "50100123", "01", "010-01234"],
            tele_code=["CEL", "MA", "EO"],
            primary_ind=["Y", "Y", "N"],
            atyp_code=["MA", "MA", "EO"],
            addr_seqno=[-1, 2, 10],
            priority=["1", "2", "10"],
            last_name=NAMES[:2],
            first_name=NAMES[:2],
        ),
        "addresses": generate_rows(
            600,
            {"pidm": skewed_pidms},
            atyp_code=["MA", "MA", "LL", "PM", "EO", "BI"],
            seqno=[-1, 2, 10],
            status_ind=["I", None, None, None],
            street_line1=STREETS + [None] * 2,
            street_line2=["Apt 1"] * 9 + ["é" * 16_400],
            city=["Ayr", " Ely", None],
            stat_code=["IN", "NSW", "ZÖ"],
            zip=["00501", "00502", None],
            natn_code=["US", "AU"],
            activity_date=TIMES,
        ),
        "curricula": generate_rows(
            500,
            {"pidm": skewed_pidms},
            seqno=[-1, 9, 10],
            program_code=PROGRAMS,
            activity_date=TIMES[4:8],
            cact_code=["ACTIVE", "ACTIVE", "ACTIVE", "INACTIVE"],
        ),
        "student_terms": generate_rows(
            300,
            {"pidm": skewed_pidms},
            term_code_eff=TERMS,
            stst_code=["AS"] * 5 + ["WD", "as"],
            exp_grad_date=TIMES[-3:],
            coll_code_1=["ED", "SC"],
            levl_code=["UG", "GR"],
            dept_code=["D1"],
        ),
        "registrations": generate_rows(
            900,
            {"pidm": skewed_pidms},
            term_code=TERMS + ["202430", "202510"],
            course_code=["C1", "C2", "C3"],
            rsts_code=["RE", "RW", "AU", "FL", "DD", "re"],
            credit_hr=[0, 3, 4],
            rsts_date=TIMES,
            activity_date=TIMES + [NOW + timedelta(days=7)],
        ),
        "jobs": generate_rows(
            900,
            {"pidm": skewed_pidms},
            **job_keys,
            effective_date=TIMES,
            job_status=["A", "A", "A", "B", "T"],
            job_desc=["Tutor", "Tutor ", "Head\tCook"],
            orgn_code_ts=UNITS + ["U99"],
            ecls_code=["FA", "FA", "FA", "TB", "LR"],
            supervisor_pidm=all_pidms + [999] * 30,
            activity_date=TIMES,
        ),
        "job_contracts": generate_rows(
            700,
            {"pidm": skewed_pidms},
            **job_keys,
            contract_type=["P", "P", "S", "S", "O"],
            begin_date=TIMES,
            end_date=TIMES + [None] * 8,
        ),
        "grant_ledger": generate_rows(
            50,
            {"state_code": states + [""]},
            entered_dt=timestamps[:30],
            access_token=tokens + [None] * 40,
            expire_dt=timestamps[:30],
        ),
        "ledger_calls": calls + rng.sample(calls, 60),
    }
