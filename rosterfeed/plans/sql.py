"""Shared DuckDB subqueries over the source tables, with empty strings converted to null."""

from rosterfeed.sources.schemas import SCHEMAS, TEXT


def cleaned_table_sql(table: str) -> str:
    columns = (
        (
            f"nullif({field.name}, '') AS {field.name}"
            if field.dataType == TEXT
            else field.name
        )
        for field in SCHEMAS[table]
    )
    return f"(SELECT {', '.join(columns)} FROM {table})"


CODES = cleaned_table_sql("code_values")
PERSONS = cleaned_table_sql("persons")
NAMES = cleaned_table_sql("person_names")
CONTACTS = cleaned_table_sql("contacts")
ADDRESSES = cleaned_table_sql("addresses")
CURRICULA = cleaned_table_sql("curricula")
STUDENT_TERMS = cleaned_table_sql("student_terms")
REGISTRATIONS = cleaned_table_sql("registrations")
JOBS = cleaned_table_sql("jobs")
CONTRACTS = cleaned_table_sql("job_contracts")
LEDGER = cleaned_table_sql("grant_ledger")
CALLS = f"(SELECT DISTINCT * FROM {cleaned_table_sql('ledger_calls')})"

CURRENT_NAMES = f"(SELECT * FROM {NAMES} WHERE change_ind IS NULL)"
ORGANISATIONS = f"(SELECT * FROM {CODES} WHERE kind = 'ORGN')"
LIVE_REGISTRATIONS = (
    f"(SELECT * FROM {REGISTRATIONS} WHERE rsts_code IN ('AU', 'FL', 'RE', 'RW'))"
)

NOW = "TIMESTAMP '2025-10-01 00:00:00'"


def delta_sql(before_sql: str, after_sql: str, key: str) -> str:
    return f"""
    WITH earlier AS ({before_sql}), later AS ({after_sql}),
    moves AS (
        SELECT {key}, true AS added FROM (FROM later EXCEPT FROM earlier)
        UNION ALL SELECT {key}, false FROM (FROM earlier EXCEPT FROM later)
    )
    SELECT {key},
           CASE WHEN NOT EXISTS (FROM earlier e WHERE e.{key} = m.{key}) THEN 'add'
                WHEN NOT EXISTS (FROM later l WHERE l.{key} = m.{key}) THEN 'remove'
                ELSE 'change' END AS change_type,
           count(*) FILTER (added) AS rows_added, count(*) FILTER (NOT added) AS rows_removed
    FROM moves m WHERE {key} IS NOT NULL GROUP BY {key}
    """
