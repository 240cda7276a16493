"""Reference DuckDB SQL for the expected results of the workforce queries."""

from rosterfeed.plans.sql import (
    ADDRESSES,
    CONTACTS,
    CONTRACTS,
    CURRENT_NAMES,
    JOBS,
    LIVE_REGISTRATIONS,
    NOW,
    ORGANISATIONS,
    PERSONS,
    STUDENT_TERMS,
    delta_sql,
)

ELIGIBILITY_PREDICATE = (
    "job_status IN ('A', 'B') AND ecls_code NOT IN ('LR', 'S1', 'S2')"
)

FEED_COLUMNS = """
    pers_net_id last_name given_name middle_name primary_email title department student_id
    perm_addr_line1 perm_addr_line2 perm_addr_city perm_addr_state perm_addr_postal perm_addr_phone
    bill_addr_line1 bill_addr_city bill_addr_state bill_addr_postal emer_addr_name emer_addr_phone
    college hr_code
""".split()


def versions_in_effect_sql(as_of: str, jobs_table: str = JOBS) -> str:
    return f"""
    SELECT * FROM {jobs_table}
    WHERE posn IS NOT NULL AND suff IS NOT NULL AND effective_date <= {as_of}
    QUALIFY rank() OVER (PARTITION BY pidm, posn, suff ORDER BY effective_date DESC) = 1
    """


def open_assignments_sql(as_of: str) -> str:
    return f"""
    SELECT DISTINCT pidm, posn, suff, contract_type, job_status, ecls_code, job_desc AS title,
           orgn_code_ts AS orgn_code, o.title AS department
    FROM ({versions_in_effect_sql(as_of)}) j
    JOIN {CONTRACTS} c USING (pidm, posn, suff)
    JOIN {ORGANISATIONS} o ON o.code = orgn_code_ts AND eff_date <= {as_of} AND {as_of} < nchg_date
    WHERE {ELIGIBILITY_PREDICATE} AND contract_type IN ('P', 'S') AND coalesce(end_date > {as_of}, true)
    """


JOBS_IN_EFFECT = f"""
SELECT DISTINCT pidm, posn, suff, effective_date, job_status, job_desc, orgn_code_ts, ecls_code
FROM ({versions_in_effect_sql(NOW)}) WHERE {ELIGIBILITY_PREDICATE}
"""

OPEN_ASSIGNMENTS = open_assignments_sql(NOW)

REGISTERED_COLLEGE = f"""
SELECT DISTINCT ON (pidm) pidm, coalesce(term_code_eff, '190010') AS ranked_term,
       coll_code_1 AS college
FROM {STUDENT_TERMS}
WHERE pidm IN (SELECT pidm FROM {LIVE_REGISTRATIONS} WHERE term_code >= '202530')
ORDER BY pidm, ranked_term DESC, college NULLS LAST
"""


def workforce_members_sql(as_of: str) -> str:
    return f"""
    WITH held AS (
        SELECT contract_type, p.udc_id AS pers_net_id, last_name, first_name AS given_name,
               coalesce(mi, ' ') AS middle_name, title, department, public_id AS student_id,
               college, if(p.empl_status = 'A', 'Y', 'N') AS hr_code
        FROM ({open_assignments_sql(as_of)}) a
        LEFT JOIN {CURRENT_NAMES} n ON n.pidm = a.pidm
        LEFT JOIN {PERSONS} p ON p.pidm = n.pidm
        LEFT JOIN ({REGISTERED_COLLEGE}) r ON r.pidm = a.pidm
    )
    SELECT DISTINCT * EXCLUDE (contract_type) FROM held
    QUALIFY pers_net_id IS NULL
         OR contract_type = min(contract_type) OVER (PARTITION BY pers_net_id)
    """


WORKFORCE_MEMBERS = workforce_members_sql(NOW)

_CURRENT_ID_MAPPING = f"""
(SELECT DISTINCT public_id AS student_id, pidm FROM {CURRENT_NAMES} WHERE public_id IS NOT NULL)
"""


def _lookup_sql(columns: str, candidates_sql: str) -> str:
    """Build SQL for each ID's distinct match count `n` and, if the match is unique, its values `v`."""
    return f"""(
        SELECT student_id, count(*) AS n, if(count(*) = 1, any_value(v), NULL) AS v
        FROM (SELECT DISTINCT student_id, [{columns}] AS v
              FROM {_CURRENT_ID_MAPPING} JOIN ({candidates_sql}) USING (pidm))
        GROUP BY student_id
    )"""


def _max_version_sql(
    table: str, condition: str, version_col: str, post_filter: str = "true"
) -> str:
    return f"""
    SELECT * FROM {table} WHERE {condition}
    QUALIFY {version_col} = max({version_col}) OVER (PARTITION BY pidm) AND {post_filter}
    """


_EMAIL = _lookup_sql(
    "email_address", f"FROM {CONTACTS} WHERE kind = 'EMAIL' AND preferred_ind = 'Y'"
)
_PHONE = _lookup_sql(
    "phone_area, phone_number",
    _max_version_sql(
        CONTACTS,
        "kind = 'PHONE' AND atyp_code = 'MA'",
        "addr_seqno",
        "primary_ind = 'Y'",
    ),
)
_EMERGENCY = _lookup_sql(
    "last_name, first_name, phone_area, phone_number",
    _max_version_sql(CONTACTS, "kind = 'EMERGENCY'", "priority"),
)
_HOME = _lookup_sql(
    "street_line1, street_line2, city, "
    "if(length(stat_code) > 2 AND natn_code <> 'US', 'FC', stat_code), zip",
    _max_version_sql(ADDRESSES, "atyp_code = 'MA'", "seqno", "status_ind IS NULL"),
)
_WORK = _lookup_sql(
    "street_line1, city, stat_code, zip",
    _max_version_sql(ADDRESSES, "atyp_code = 'EO'", "seqno", "status_ind IS NULL"),
)

WORKFORCE_CONTACT_LOOKUP = f"""
SELECT student_id, e.v[1] AS primary_email, nullif(concat(p.v[1], p.v[2]), '') AS perm_addr_phone,
       if(m.n = 1, concat(m.v[1], ', ', m.v[2]), NULL) AS emer_addr_name,
       nullif(concat(m.v[3], m.v[4]), '') AS emer_addr_phone,
       coalesce(e.n, 0) AS email_matches, coalesce(p.n, 0) AS phone_matches,
       coalesce(m.n, 0) AS emergency_matches
FROM (SELECT DISTINCT student_id FROM {_CURRENT_ID_MAPPING})
LEFT JOIN {_EMAIL} e USING (student_id)
LEFT JOIN {_PHONE} p USING (student_id)
LEFT JOIN {_EMERGENCY} m USING (student_id)
"""

WORKFORCE_ADDRESS_LOOKUP = f"""
SELECT student_id, h.v[1] AS perm_addr_line1, h.v[2] AS perm_addr_line2, h.v[3] AS perm_addr_city,
       h.v[4] AS perm_addr_state, h.v[5] AS perm_addr_postal, w.v[1] AS bill_addr_line1,
       w.v[2] AS bill_addr_city, w.v[3] AS bill_addr_state, w.v[4] AS bill_addr_postal,
       coalesce(h.n, 0) AS home_matches, coalesce(w.n, 0) AS work_matches
FROM (SELECT DISTINCT student_id FROM {_CURRENT_ID_MAPPING})
LEFT JOIN {_HOME} h USING (student_id)
LEFT JOIN {_WORK} w USING (student_id)
"""

WORKFORCE_ROSTER = f"""
SELECT {", ".join(FEED_COLUMNS)}
FROM ({WORKFORCE_MEMBERS})
LEFT JOIN ({WORKFORCE_CONTACT_LOOKUP}) USING (student_id)
LEFT JOIN ({WORKFORCE_ADDRESS_LOOKUP}) USING (student_id)
"""

_RENDERED_LINES = f"""
(SELECT DISTINCT concat({", chr(9), ".join(FEED_COLUMNS)}) AS line FROM ({WORKFORCE_ROSTER}))
"""

WORKFORCE_FEED_LINES = f"""
SELECT true AS is_header, replace('{" ".join(FEED_COLUMNS).upper()}', ' ', chr(9)) AS line
UNION ALL
SELECT false, line FROM {_RENDERED_LINES} WHERE strlen(line) <= 32765
"""

_PARSED_FIELDS = ", ".join(
    f"nullif(f[{i}], '') AS {name}" for i, name in enumerate(FEED_COLUMNS, 1)
)

WORKFORCE_FEED_READBACK = f"""
WITH records AS (
    SELECT unnest(string_split(line, chr(13) || chr(10))) AS record
    FROM ({WORKFORCE_FEED_LINES}) WHERE NOT is_header
)
SELECT {_PARSED_FIELDS} FROM (SELECT string_split(record, chr(9)) AS f FROM records) WHERE len(f) = 22
"""

AMBIGUOUS_LOOKUPS = f"""
WITH counts AS (
    SELECT student_id, unnest(['email', 'phone', 'emergency', 'home', 'work']) AS lookup,
           unnest([email_matches, phone_matches, emergency_matches, home_matches, work_matches])
               AS matches
    FROM ({WORKFORCE_CONTACT_LOOKUP}) JOIN ({WORKFORCE_ADDRESS_LOOKUP}) USING (student_id)
), members AS ({WORKFORCE_MEMBERS})
SELECT student_id, lookup, matches,
       (SELECT count(*) FROM {_CURRENT_ID_MAPPING} h WHERE h.student_id = c.student_id) AS holders,
       EXISTS (FROM members m WHERE m.student_id = c.student_id) AS on_roster
FROM counts c WHERE matches > 1
"""

WORKFORCE_RUN_TOTALS = f"""
SELECT 'roster_rows' AS measure, count(*) AS total FROM ({WORKFORCE_ROSTER})
UNION ALL
SELECT 'conflict_ids', count(DISTINCT student_id) FROM ({AMBIGUOUS_LOOKUPS}) WHERE on_roster
UNION ALL SELECT 'feed_lines', count(*) FROM {_RENDERED_LINES} WHERE strlen(line) <= 32765
UNION ALL SELECT 'rejected_lines', count(*) FROM {_RENDERED_LINES} WHERE strlen(line) > 32765
"""

WORKFORCE_FEED_DELTA = delta_sql(
    workforce_members_sql("TIMESTAMP '2025-09-01 00:00:00'"),
    WORKFORCE_MEMBERS,
    "pers_net_id",
)

_RUNS = " UNION ".join(
    f"""SELECT pidm, posn, suff, contract_type, title, department, {month} AS run
        FROM ({open_assignments_sql(f"make_timestamp(2025, {month}, 1, 0, 0, 0)")})"""
    for month in range(5, 11)
)

WORKFORCE_HISTORY = f"""
SELECT pidm, posn, suff, contract_type, title, department,
       make_timestamp(2025, min(run), 1, 0, 0, 0) AS valid_from,
       if(max(run) < 10, make_timestamp(2025, max(run) + 1, 1, 0, 0, 0), NULL) AS valid_to
FROM (
    SELECT *, run - row_number() OVER (
        PARTITION BY pidm, posn, suff, contract_type, title, department ORDER BY run) AS series
    FROM ({_RUNS})
)
GROUP BY pidm, posn, suff, contract_type, title, department, series
"""

WORKFORCE_EXCLUSION_REASONS = f"""
WITH versions AS ({versions_in_effect_sql(NOW)}),
assigned AS ({OPEN_ASSIGNMENTS}),
sign_ons AS (SELECT pidm, udc_id FROM {PERSONS} WHERE pidm IN (SELECT pidm FROM {CURRENT_NAMES})),
loaded AS (SELECT udc_id FROM assigned JOIN sign_ons USING (pidm) WHERE contract_type = 'P'),
placed AS (
    FROM versions WHERE {ELIGIBILITY_PREDICATE} AND orgn_code_ts IN (
        SELECT code FROM {ORGANISATIONS} WHERE eff_date <= {NOW} AND {NOW} < nchg_date)
),
progress AS (
    SELECT pidm, posn, suff, 1 AS stage FROM {JOBS} WHERE posn IS NOT NULL AND suff IS NOT NULL
    UNION ALL SELECT pidm, posn, suff, 2 FROM versions
    UNION ALL SELECT pidm, posn, suff, 3 FROM versions WHERE job_status IN ('A', 'B')
    UNION ALL SELECT pidm, posn, suff, 4 FROM versions WHERE {ELIGIBILITY_PREDICATE}
    UNION ALL SELECT pidm, posn, suff, 5 FROM placed
    UNION ALL SELECT pidm, posn, suff, 6 FROM placed JOIN {CONTRACTS} USING (pidm, posn, suff)
              WHERE contract_type IN ('P', 'S')
    UNION ALL SELECT pidm, posn, suff, 7 FROM assigned
    UNION ALL SELECT pidm, posn, suff, 8 FROM assigned LEFT JOIN sign_ons s USING (pidm)
              WHERE contract_type = 'P' OR NOT EXISTS (FROM loaded l WHERE l.udc_id = s.udc_id)
)
SELECT pidm, posn, suff,
       ['not_in_effect', 'status', 'class', 'organisation', 'no_contract', 'contract_ended',
        'secondary_suppressed', 'included'][max(stage)] AS reason
FROM progress GROUP BY pidm, posn, suff
"""

RULE_CHANGE_IMPACT = f"""
WITH judged AS (
    SELECT *, unnest(['suffix_00_only', 'no_temporary', 'status_a_only']) AS rule_name,
           unnest([suff = '00', ecls_code NOT IN ('TB', 'TF', 'TM'), job_status = 'A']) AS kept
    FROM ({OPEN_ASSIGNMENTS})
)
SELECT rule_name, orgn_code, count(DISTINCT (pidm, posn, suff)) AS job_count,
       count(DISTINCT pidm) AS people,
       job_count - count(DISTINCT (pidm, posn, suff)) FILTER (kept) AS jobs_lost,
       count(DISTINCT pidm) FILTER (NOT stays) AS people_lost
FROM (SELECT *, bool_or(kept) OVER (PARTITION BY rule_name, pidm) AS stays FROM judged)
GROUP BY rule_name, orgn_code
"""

UPCOMING_EXITS = f"""
WITH open_jobs AS (SELECT DISTINCT pidm, posn, suff FROM ({OPEN_ASSIGNMENTS})),
versions AS (FROM {JOBS} JOIN open_jobs USING (pidm, posn, suff)),
contracts AS (
    FROM {CONTRACTS} JOIN open_jobs USING (pidm, posn, suff) WHERE contract_type IN ('P', 'S')
), moments AS (
    SELECT pidm, posn, suff, effective_date AS moment FROM versions
    UNION SELECT pidm, posn, suff, end_date FROM contracts
    UNION SELECT pidm, posn, suff, nchg_date
          FROM versions JOIN {ORGANISATIONS} ON code = orgn_code_ts
), in_effect AS (
    SELECT *, EXISTS (FROM {ORGANISATIONS} o WHERE o.code = orgn_code_ts
                      AND o.eff_date <= moment AND moment < o.nchg_date) AS placed
    FROM moments JOIN versions USING (pidm, posn, suff)
    WHERE moment > {NOW} AND moment < TIMESTAMP '2099-12-31' AND effective_date <= moment
    QUALIFY rank() OVER (PARTITION BY pidm, posn, suff, moment ORDER BY effective_date DESC) = 1
), tested AS (
    SELECT pidm, posn, suff, moment, CASE
        WHEN bool_or(job_status IN ('A', 'B')) IS NOT TRUE THEN 'status'
        WHEN bool_or({ELIGIBILITY_PREDICATE}) IS NOT TRUE THEN 'class'
        WHEN bool_or({ELIGIBILITY_PREDICATE} AND placed) IS NOT TRUE THEN 'organisation'
        WHEN NOT bool_or(coalesce(end_date > moment, true)) THEN 'contract_ended' END AS reason
    FROM in_effect JOIN contracts USING (pidm, posn, suff) GROUP BY pidm, posn, suff, moment
)
SELECT pidm, posn, suff, min(moment) AS exit_at, arg_min(reason, moment) AS reason
FROM open_jobs LEFT JOIN (FROM tested WHERE reason IS NOT NULL) USING (pidm, posn, suff)
GROUP BY pidm, posn, suff
"""
