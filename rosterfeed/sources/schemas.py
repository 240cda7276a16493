"""Declared schemas of the source tables. `pidm` is the person key throughout."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rosterfeed.errors import SchemaError

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "code_values": _build_schema(
        kind=TEXT,
        code=TEXT,
        title=TEXT,
        eff_date=TIME,
        nchg_date=TIME,
        parent_code=TEXT,
    ),
    "persons": _build_schema(
        pidm=LONG,
        udc_id=TEXT,
        pref_first_name=TEXT,
        sex=TEXT,
        birth_date=TIME,
        ethn_code=TEXT,
        empl_status=TEXT,
    ),
    "person_names": _build_schema(
        pidm=LONG,
        public_id=TEXT,
        first_name=TEXT,
        mi=TEXT,
        last_name=TEXT,
        change_ind=TEXT,
        activity_date=TIME,
    ),
    "contacts": _build_schema(
        pidm=LONG,
        kind=TEXT,
        status_ind=TEXT,
        activity_date=TIME,
        email_address=TEXT,
        emal_code=TEXT,
        preferred_ind=TEXT,
        phone_area=TEXT,
        phone_number=TEXT,
        tele_code=TEXT,
        primary_ind=TEXT,
        atyp_code=TEXT,
        addr_seqno=INT,
        priority=TEXT,
        last_name=TEXT,
        first_name=TEXT,
    ),
    "addresses": _build_schema(
        pidm=LONG,
        atyp_code=TEXT,
        seqno=INT,
        status_ind=TEXT,
        street_line1=TEXT,
        street_line2=TEXT,
        city=TEXT,
        stat_code=TEXT,
        zip=TEXT,
        natn_code=TEXT,
        activity_date=TIME,
    ),
    "curricula": _build_schema(
        pidm=LONG, seqno=INT, program_code=TEXT, activity_date=TIME, cact_code=TEXT
    ),
    "student_terms": _build_schema(
        pidm=LONG,
        term_code_eff=TEXT,
        stst_code=TEXT,
        exp_grad_date=TIME,
        coll_code_1=TEXT,
        levl_code=TEXT,
        dept_code=TEXT,
        majr_code_1=TEXT,
        majr_code_minr_1=TEXT,
    ),
    "registrations": _build_schema(
        pidm=LONG,
        term_code=TEXT,
        course_code=TEXT,
        rsts_code=TEXT,
        credit_hr=INT,
        rsts_date=TIME,
        activity_date=TIME,
    ),
    "jobs": _build_schema(
        pidm=LONG,
        posn=TEXT,
        suff=TEXT,
        effective_date=TIME,
        job_status=TEXT,
        job_desc=TEXT,
        orgn_code_ts=TEXT,
        ecls_code=TEXT,
        supervisor_pidm=LONG,
        activity_date=TIME,
    ),
    "job_contracts": _build_schema(
        pidm=LONG,
        posn=TEXT,
        suff=TEXT,
        contract_type=TEXT,
        begin_date=TIME,
        end_date=TIME,
    ),
    "grant_ledger": _build_schema(
        state_code=TEXT, entered_dt=TIME, access_token=TEXT, expire_dt=TIME
    ),
    "ledger_calls": _build_schema(
        call_id=LONG,
        called_at=TIME,
        call_type=TEXT,
        state_code=TEXT,
        access_token=TEXT,
        logged_at=TIME,
    ),
}

# Detail tables have zero or more rows per person. FEED_TABLES lists all inputs to the two feeds.
PERSON_DETAIL_TABLES = (
    "person_names",
    "contacts",
    "addresses",
    "curricula",
    "student_terms",
    "registrations",
    "jobs",
    "job_contracts",
)
FEED_TABLES = ("code_values", "persons", *PERSON_DETAIL_TABLES)


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    expected_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[table]
    }
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"table {table}: {'; '.join(mismatches)}")
