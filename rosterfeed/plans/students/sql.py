"""DuckDB SQL reference implementations of the student queries."""

from rosterfeed.plans.sql import (
    ADDRESSES,
    CODES,
    CONTACTS,
    CURRENT_NAMES,
    CURRICULA,
    LIVE_REGISTRATIONS,
    PERSONS,
    STUDENT_TERMS,
    delta_sql,
)
from rosterfeed.plans.students.population import LISTED_PROGRAMS

_LISTED_CURRICULA = f"""(
    SELECT *, activity_date::DATE AS activity_day FROM {CURRICULA}
    WHERE program_code IN {LISTED_PROGRAMS} AND activity_date IS NOT NULL AND seqno IS NOT NULL
)"""


def _latest_curriculum_sql(version_expr: str) -> str:
    return f"""
    SELECT DISTINCT pidm, program_code, activity_day, seqno FROM {_LISTED_CURRICULA}
    QUALIFY {version_expr} = max({version_expr}) FILTER (cact_code = 'ACTIVE') OVER (PARTITION BY pidm)
    """


LATEST_CURRICULUM = _latest_curriculum_sql("(activity_day, seqno)")


def active_students_sql(term: str) -> str:
    return f"""
    SELECT DISTINCT pidm, coalesce(strftime(exp_grad_date, '%Y'), 'TBD') AS grad_year, term_code_eff
    FROM {STUDENT_TERMS} s
    WHERE stst_code = 'AS' AND term_code_eff >= '{term}' AND NOT EXISTS (
        FROM {STUDENT_TERMS} n WHERE n.pidm = s.pidm AND n.term_code_eff > s.term_code_eff)
    """


ACTIVE_STUDENTS = active_students_sql("202530")


def _latest_phone_sql(tele_code: str) -> str:
    return f"""(
        SELECT DISTINCT ON (pidm) pidm,
               phone_area || concat('-', phone_number[1:3], '-', phone_number[4:7]) AS shown
        FROM {CONTACTS} WHERE kind = 'PHONE' AND tele_code = '{tele_code}' AND status_ind IS NULL
        ORDER BY pidm, activity_date DESC NULLS FIRST, phone_area, phone_number
    )"""


LATEST_CONTACTS = f"""
SELECT pidm, lower(e.email_address) AS secondary_email, coalesce(c.shown, 'N/A') AS cell_phone,
       coalesce(m.shown, 'N/A') AS phone
FROM {PERSONS}
LEFT JOIN (
    SELECT DISTINCT ON (pidm) pidm, email_address
    FROM {CONTACTS} WHERE kind = 'EMAIL' AND emal_code = 'ADMS' AND status_ind = 'A'
    ORDER BY pidm, activity_date DESC NULLS FIRST, email_address
) e USING (pidm)
LEFT JOIN {_latest_phone_sql("CEL")} c USING (pidm)
LEFT JOIN {_latest_phone_sql("MA")} m USING (pidm)
"""

CURRENT_ADDRESSES = f"""
SELECT DISTINCT ON (pidm, atyp_code) pidm, atyp_code, seqno, street_line1, city, stat_code, zip
FROM {ADDRESSES} WHERE status_ind IS NULL AND seqno IS NOT NULL AND atyp_code IS NOT NULL
ORDER BY pidm, atyp_code, seqno DESC, street_line1, city, stat_code, zip
"""

MAILING_ADDRESS = f"""
WITH newest AS (FROM ({CURRENT_ADDRESSES}) WHERE atyp_code IN ('LL', 'MA', 'PM')),
picked AS (
    SELECT DISTINCT ON (pidm, field) *
    FROM (SELECT pidm, atyp_code, unnest([1, 2, 3, 4]) AS field,
                 unnest([street_line1, city, stat_code, zip]) AS text FROM newest)
    WHERE text IS NOT NULL ORDER BY pidm, field, atyp_code
)
SELECT pidm, coalesce(max(text) FILTER (field = 1), 'No LL, MA, or PM address') AS mailing_street1,
       max(text) FILTER (field = 2) AS mailing_city, max(text) FILTER (field = 3) AS mailing_state,
       max(text) FILTER (field = 4) AS mailing_zip, count(DISTINCT atyp_code)::INT AS types_used
FROM {PERSONS} LEFT JOIN picked USING (pidm) GROUP BY pidm
"""


def student_roster_sql(term: str) -> str:
    return f"""
    SELECT DISTINCT pidm, public_id AS student_id,
           coalesce(pref_first_name, n.first_name) AS first_name, last_name, sex AS gender,
           birth_date AS date_of_birth, race.title AS race, udc_id AS udcid, email,
           secondary_email, cell_phone, phone, grad_year, program_code, prog.title AS program_desc,
           mailing_street1, mailing_city, mailing_state, mailing_zip
    FROM ({LATEST_CURRICULUM})
    JOIN ({active_students_sql(term)}) USING (pidm)
    JOIN {CURRENT_NAMES} n USING (pidm)
    JOIN {PERSONS} USING (pidm)
    JOIN ({LATEST_CONTACTS}) USING (pidm)
    JOIN ({MAILING_ADDRESS}) USING (pidm)
    JOIN {CODES} race ON race.kind = 'ETHN' AND race.code = ethn_code
    JOIN {CODES} prog ON prog.kind = 'PROGRAM' AND prog.code = program_code
    LEFT JOIN (SELECT pidm, lower(email_address) AS email FROM {CONTACTS}
               WHERE kind = 'EMAIL' AND status_ind = 'A' AND preferred_ind = 'Y') USING (pidm)
    WHERE udc_id IS NOT NULL
    """


STUDENT_ROSTER = student_roster_sql("202530")
STUDENT_FEED_DELTA = delta_sql(STUDENT_ROSTER, student_roster_sql("202610"), "udcid")

_HEADER = (
    "Student ID,First Name,Last Name,Gender,Date Of Birth,Race,SSO ID,Primary Email Address,"
    "Secondary Email,Cell Phone,Phone,Grad Year,Program,Program Desc,Primary Address Address1,"
    "Primary Address Address2,Primary Address City,Primary Address State,Primary Address Zip"
)
FORMATTED_FIELDS = """[
    student_id, translate(first_name, ',', ' '), translate(last_name, ',', ' '), gender,
    upper(strftime(date_of_birth, '%d-%b-%y')), race, udcid, email,
    coalesce(secondary_email, 'null'), cell_phone, phone, grad_year, program_code,
    coalesce(program_desc, 'null'), mailing_street1, 'null', mailing_city, mailing_state,
    mailing_zip
]"""
QUOTED_LINE = (
    """array_to_string([concat('"', trim(f, ' '), '"') FOR f IN fields], ',')"""
)


def student_feed_lines_sql(term: str) -> str:
    return f"""
    SELECT DISTINCT is_header, {QUOTED_LINE} AS line
    FROM (
        SELECT true AS is_header, string_split('{_HEADER}', ',') AS fields
        UNION ALL SELECT false, {FORMATTED_FIELDS} FROM ({student_roster_sql(term)})
    )
    WHERE strlen(line) <= 32765
    """


STUDENT_FEED_LINES = student_feed_lines_sql("202530")
NEXT_TERM_FEED_LINES = student_feed_lines_sql("202610")

STUDENT_FEED_READBACK = f"""
WITH records AS (
    SELECT unnest(string_split(line, chr(13) || chr(10))) AS record
    FROM ({STUDENT_FEED_LINES}) WHERE NOT is_header
), sound AS (
    SELECT [nullif(x, '') FOR x IN regexp_extract_all(record, '"([^"]*)"', 1)] AS f
    FROM records WHERE regexp_full_match(record, '("[^"]*",){{18}}"[^"]*"')
)
SELECT f[1] AS student_id, f[2] AS first_name, f[3] AS last_name, f[4] AS gender,
       try_strptime(f[5][1:7] || if(f[5][8:] <= '25', '20', '19') || f[5][8:], '%d-%b-%Y')::DATE
           AS date_of_birth,
       f[6] AS race, f[7] AS udcid, f[8] AS email, nullif(f[9], 'null') AS secondary_email,
       nullif(f[10], 'N/A') AS cell_phone, nullif(f[11], 'N/A') AS phone,
       try_cast(f[12] AS INT) AS grad_year, f[13] AS program_code,
       nullif(f[14], 'null') AS program_desc,
       nullif(f[15], 'No LL, MA, or PM address') AS mailing_street1,
       nullif(f[16], 'null') AS mailing_street2, f[17] AS mailing_city, f[18] AS mailing_state,
       f[19] AS mailing_zip
FROM sound
"""

STUDENT_EXCLUSION_REASONS = f"""
SELECT pidm, CASE
    WHEN pidm NOT IN (SELECT pidm FROM ({LATEST_CURRICULUM})) THEN 'no_listed_program'
    WHEN pidm NOT IN (SELECT pidm FROM {STUDENT_TERMS} WHERE term_code_eff >= '202530')
        THEN 'no_term_record'
    WHEN pidm NOT IN (SELECT pidm FROM ({ACTIVE_STUDENTS})) THEN 'not_active'
    WHEN pidm NOT IN (SELECT pidm FROM {CURRENT_NAMES}) THEN 'no_current_name'
    WHEN pidm NOT IN (SELECT pidm FROM {PERSONS}) THEN 'no_demographics'
    WHEN pidm NOT IN (SELECT pidm FROM {PERSONS} JOIN {CODES} ON kind = 'ETHN' AND code = ethn_code)
        THEN 'no_ethnicity'
    WHEN pidm IN (SELECT pidm FROM {PERSONS} WHERE udc_id IS NULL) THEN 'no_sign_on'
    WHEN pidm NOT IN (SELECT pidm FROM ({LATEST_CURRICULUM})
                      JOIN {CODES} ON kind = 'PROGRAM' AND code = program_code)
        THEN 'unknown_program'
    ELSE 'included' END AS reason
FROM (SELECT DISTINCT pidm FROM {CURRICULA})
"""

MISSED_BY_TERM_FLOOR = f"""
SELECT pidm, last_term, count(DISTINCT course_code) AS courses
FROM (
    SELECT pidm, term_code_eff AS last_term FROM {STUDENT_TERMS}
    QUALIFY term_code_eff = max(term_code_eff) OVER (PARTITION BY pidm) AND stst_code = 'AS'
)
JOIN {LIVE_REGISTRATIONS} USING (pidm)
WHERE last_term < '202530' AND term_code = '202530'
  AND pidm IN (SELECT pidm FROM ({LATEST_CURRICULUM}))
GROUP BY pidm, last_term
"""


def _latest_programs_sql(version_expr: str) -> str:
    return f"""(
        SELECT pidm, seqno, string_agg(program_code, ',' ORDER BY program_code) AS programs
        FROM ({_latest_curriculum_sql(version_expr)}) GROUP BY pidm, seqno
    )"""


CURRICULUM_ORDER_DISCREPANCIES = f"""
SELECT pidm, a.seqno AS typed_seqno, b.seqno AS text_seqno, a.programs AS typed_programs,
       b.programs AS text_programs, a.programs <> b.programs AS program_changes
FROM {_latest_programs_sql("(activity_day, seqno)")} a
JOIN {_latest_programs_sql("concat(activity_day, seqno)")} b USING (pidm)
WHERE a.seqno <> b.seqno
"""

GARBLED_PHONES = f"""
WITH winners AS (
    SELECT DISTINCT ON (pidm, tele_code) pidm,
           if(tele_code = 'CEL', 'cell_phone', 'phone') AS field_name, phone_area, phone_number
    FROM {CONTACTS}
    WHERE kind = 'PHONE' AND tele_code IN ('CEL', 'MA') AND status_ind IS NULL
    ORDER BY pidm, tele_code, activity_date DESC NULLS FIRST, phone_area, phone_number
), sent AS (
    SELECT DISTINCT w.*, if(field_name = 'phone', phone, cell_phone) AS feed_value,
           (len(regexp_extract_all(concat(phone_area, phone_number), '[0-9]'))
            - len(regexp_extract_all(feed_value, '[0-9]')))::INT AS lost_digits
    FROM winners w JOIN ({STUDENT_ROSTER}) USING (pidm)
)
SELECT *, CASE
    WHEN lost_digits > 0 THEN if(phone_area IS NULL, 'no_area', 'truncated')
    WHEN phone_area IS NOT NULL AND regexp_replace(feed_value, '[0-9]', '0', 'g') <> '000-000-0000'
        THEN 'malformed' END AS problem
FROM sent WHERE problem IS NOT NULL
"""
