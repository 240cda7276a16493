"""DuckDB reference SQL for the data quality queries."""

from rosterfeed.plans.sql import (
    CODES,
    CONTRACTS,
    CURRENT_NAMES,
    PERSONS,
    cleaned_table_sql,
)
from rosterfeed.plans.students.feed import FIELD_LABELS
from rosterfeed.plans.students.sql import FORMATTED_FIELDS, QUOTED_LINE, STUDENT_ROSTER
from rosterfeed.plans.workforce.sql import FEED_COLUMNS, WORKFORCE_ROSTER
from rosterfeed.sources.schemas import FEED_TABLES, PERSON_DETAIL_TABLES


def _unpivot_sql(feed: str, roster_sql: str, id_column: str) -> str:
    """Build SQL that unpivots a roster to one row per cell, with values cast to strings."""
    return f"""
    SELECT '{feed}' AS feed, owner, column_name, cell
    FROM (SELECT {id_column} AS owner, COLUMNS(*)::VARCHAR FROM ({roster_sql}))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (owner))))
    """


UNSAFE_VALUES = f"""
SELECT DISTINCT feed, owner AS student_id, column_name, problem, cell AS bad_value
FROM ({_unpivot_sql("workforce", WORKFORCE_ROSTER, "student_id")}
      UNION ALL {_unpivot_sql("student", STUDENT_ROSTER, "student_id")})
JOIN (VALUES ('workforce', 9, 'tab'), ('workforce', 10, 'line_break'),
             ('workforce', 13, 'line_break'), ('student', 10, 'line_break'),
             ('student', 13, 'line_break'), ('student', 34, 'quote')
     ) unsafe(feed, code_point, problem) USING (feed)
WHERE contains(cell, chr(code_point))
"""

OVERLONG_ROWS = f"""
SELECT DISTINCT feed, student_id, (strlen(line) + 2)::INT AS line_bytes,
       list_max(list_zip([coalesce(strlen(f), 0) FOR f IN fields], labels))[2] AS longest_column
FROM (
    SELECT 'workforce' AS feed, student_id, {FEED_COLUMNS} AS labels,
           [{", ".join(FEED_COLUMNS)}] AS fields, concat({", chr(9), ".join(FEED_COLUMNS)}) AS line
    FROM ({WORKFORCE_ROSTER})
    UNION ALL
    SELECT 'student', student_id, {list(FIELD_LABELS)}, {FORMATTED_FIELDS} AS fields, {QUOTED_LINE}
    FROM ({STUDENT_ROSTER})
)
WHERE line_bytes > 32767
"""

REPEATED_SIGN_ONS = f"""
SELECT feed, owner AS sign_on_id, row_count,
       string_agg(column_name, ',' ORDER BY column_name) AS differing_columns
FROM (
    SELECT feed, owner, column_name, count(*) AS row_count
    FROM ({_unpivot_sql("workforce", WORKFORCE_ROSTER, "pers_net_id")}
          UNION ALL {_unpivot_sql("student", STUDENT_ROSTER, "udcid")})
    WHERE owner IS NOT NULL GROUP BY ALL HAVING count(DISTINCT [cell]) > 1
)
GROUP BY ALL
"""


def _normalised_fields_sql(
    roster_sql: str,
    first_name: str,
    email: str,
    phone: str,
    street: str,
    postal_code: str,
) -> str:
    return f"""(
        SELECT student_id, field_name, list_sort(list_distinct(list(
            nullif(lower(trim(cell, ' ')), '')))) AS cells
        FROM (
            SELECT student_id,
                   unnest(['first_name', 'email', 'phone', 'street', 'zip']) AS field_name,
                   unnest([{first_name}, {email}, regexp_replace({phone}, '[^0-9]', '', 'g'),
                           nullif({street}, 'No LL, MA, or PM address'), {postal_code}]) AS cell
            FROM ({roster_sql})
        ) GROUP BY student_id, field_name
    )"""


_WORKFORCE_FIELDS = _normalised_fields_sql(
    WORKFORCE_ROSTER,
    "given_name",
    "primary_email",
    "perm_addr_phone",
    "perm_addr_line1",
    "perm_addr_postal",
)
_STUDENT_FIELDS = _normalised_fields_sql(
    STUDENT_ROSTER, "first_name", "email", "phone", "mailing_street1", "mailing_zip"
)

FEED_DISAGREEMENTS = f"""
SELECT student_id, field_name,
       CASE WHEN len(s.cells) = 0 THEN 'workforce_only' WHEN len(w.cells) = 0 THEN 'student_only'
            WHEN list_has_any(w.cells, s.cells) THEN 'overlap' ELSE 'different' END AS finding
FROM {_WORKFORCE_FIELDS} w JOIN {_STUDENT_FIELDS} s USING (student_id, field_name)
WHERE w.cells <> s.cells
"""

CONTACT_COMPLETENESS = f"""
SELECT grouping(unit) = 1 AS is_total, coalesce(unit, 'ALL') AS department,
       count(DISTINCT student_id) AS members,
       count(DISTINCT student_id) FILTER (primary_email IS NOT NULL) AS with_email,
       count(DISTINCT student_id) FILTER (perm_addr_phone IS NOT NULL) AS with_phone,
       count(DISTINCT student_id) FILTER (perm_addr_line1 IS NOT NULL) AS with_home,
       count(DISTINCT student_id) FILTER (bill_addr_line1 IS NOT NULL) AS with_work,
       count(DISTINCT student_id) FILTER (emer_addr_phone IS NOT NULL) AS with_emergency,
       count(DISTINCT student_id) FILTER (
           primary_email || perm_addr_phone || perm_addr_line1 || bill_addr_line1
           || emer_addr_phone IS NOT NULL) / nullif(members, 0) AS complete_share
FROM (SELECT *, coalesce(department, '(none)') AS unit FROM ({WORKFORCE_ROSTER}))
WHERE student_id IS NOT NULL GROUP BY ROLLUP (unit)
"""


def _null_count_sql(relation: str) -> str:
    null_counts_sql = f"SELECT count(*) - count(COLUMNS(*)) FROM {relation}"
    return f"(SELECT list_sum([*COLUMNS(*)]) FROM ({null_counts_sql}))"


SNAPSHOT_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read,
           ({_null_count_sql(cleaned_table_sql(table))} - {_null_count_sql(table)})::BIGINT AS empty_strings,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {cleaned_table_sql(table)})) AS rows_written,
           {_null_count_sql(f"(SELECT DISTINCT * FROM {cleaned_table_sql(table)})")}::BIGINT AS null_values
    """ for table in FEED_TABLES)


def _orphan_check_sql(check_name: str, key_columns: list[str], parent_sql: str) -> str:
    key = ", ".join(key_columns)
    return f"""
    SELECT '{check_name}' AS check_name, count(*) AS checked_rows,
           count(*) FILTER (found IS NULL) AS orphan_rows,
           count(DISTINCT row({key})) FILTER (found IS NULL) AS orphan_keys
    FROM {cleaned_table_sql(check_name.split(".")[0])}
    LEFT JOIN (SELECT DISTINCT *, true FROM ({parent_sql})) parent({key}, found) USING ({key})
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in key_columns)}
    """


def _codes_sql(kind: str) -> str:
    return f"SELECT code FROM {CODES} WHERE kind = '{kind}'"


ORPHAN_KEYS = " UNION ALL ".join(
    [
        *(
            _orphan_check_sql(f"{table}.pidm", ["pidm"], f"SELECT pidm FROM {PERSONS}")
            for table in PERSON_DETAIL_TABLES
        ),
        _orphan_check_sql(
            "persons.pidm", ["pidm"], f"SELECT pidm FROM {CURRENT_NAMES}"
        ),
        _orphan_check_sql("persons.ethn_code", ["ethn_code"], _codes_sql("ETHN")),
        _orphan_check_sql(
            "curricula.program_code", ["program_code"], _codes_sql("PROGRAM")
        ),
        _orphan_check_sql("jobs.orgn_code_ts", ["orgn_code_ts"], _codes_sql("ORGN")),
        _orphan_check_sql(
            "jobs.contract",
            ["pidm", "posn", "suff"],
            f"SELECT pidm, posn, suff FROM {CONTRACTS}",
        ),
    ]
)

VERSION_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, pidm, count(*) AS versions,
           count(*) FILTER (forms > 1) AS conflicts, max(forms) AS most_forms
    FROM (
        SELECT pidm, count(DISTINCT form) AS forms
        FROM (SELECT COLUMNS(lambda name: name <> 'activity_date') FROM {cleaned_table_sql(table)}) form
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in version_columns)}
        GROUP BY pidm, {", ".join(version_columns)}
    ) GROUP BY pidm HAVING conflicts > 0
    """
    for table, version_columns in {
        "jobs": ["posn", "suff", "effective_date"],
        "job_contracts": ["posn", "suff"],
        "student_terms": ["term_code_eff"],
        "curricula": ["seqno"],
        "addresses": ["atyp_code", "seqno"],
    }.items()
)

PLACEHOLDER_VALUES = """
SELECT field_name, field_value, count(*) AS estimated_rows,
       (sum(count(*)) OVER (PARTITION BY field_name))::BIGINT AS total_rows
FROM (
    SELECT 'registrations.pidm' AS field_name, pidm::VARCHAR AS field_value FROM registrations
    UNION ALL SELECT 'contacts.email_address', email_address FROM contacts
    UNION ALL SELECT 'contacts.phone_number', phone_number FROM contacts
    UNION ALL SELECT 'addresses.street_line1', street_line1 FROM addresses
    UNION ALL SELECT 'persons.birth_date', strftime(birth_date, '%Y-%m-%d') FROM persons
)
WHERE field_value <> '' GROUP BY field_name, field_value QUALIFY estimated_rows * 200 >= total_rows
"""
