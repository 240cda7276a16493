"""DuckDB reference SQL for the queries that span both feeds."""

from rosterfeed.plans.sql import LIVE_REGISTRATIONS, PERSONS
from rosterfeed.plans.students.sql import (
    FORMATTED_FIELDS,
    QUOTED_LINE,
    STUDENT_FEED_LINES,
    STUDENT_FEED_READBACK,
    STUDENT_ROSTER,
)
from rosterfeed.plans.workforce.sql import (
    ELIGIBILITY_PREDICATE,
    FEED_COLUMNS,
    WORKFORCE_EXCLUSION_REASONS,
    WORKFORCE_FEED_LINES,
    WORKFORCE_FEED_READBACK,
    WORKFORCE_ROSTER,
)

# The standard feed queries with the overrides from the example settings applied.
_EXAMPLE_WORKFORCE_LINES = WORKFORCE_FEED_LINES.replace(
    ELIGIBILITY_PREDICATE,
    f"{ELIGIBILITY_PREDICATE} AND job_status = 'A' AND ecls_code NOT IN ('TB', 'TF', 'TM')",
)
_EXAMPLE_STUDENT_LINES = (
    STUDENT_FEED_LINES.replace(
        "program_code IN", "program_code !~ 'LIC-.*' AND program_code IN"
    )
    .replace("(activity_day, seqno)", "concat(activity_day, seqno)")
    .replace("%d-%b-%y", "%Y-%m-%d")
    .replace("No LL, MA, or PM address", "No address on file")
    .replace("Student ID,", "Campus ID,")
    .replace(",Program,", ",Program Code,")
)

DELIVERED_RECORDS = f"""
SELECT file_name, nullif(unnest(string_split(line, chr(13) || chr(10))), '') AS line
FROM (SELECT 'workforce.txt' AS file_name, line FROM ({_EXAMPLE_WORKFORCE_LINES})
      UNION ALL SELECT 'students.csv', line FROM ({_EXAMPLE_STUDENT_LINES}))
"""

RECONCILED_SIGN_ONS = f"""
WITH sent AS (
    SELECT 'workforce' AS feed, pers_net_id AS sign_on_id,
           concat({", chr(9), ".join(FEED_COLUMNS)}) AS line
    FROM ({WORKFORCE_ROSTER})
    UNION ALL
    SELECT 'student', nullif(trim(udcid, ' '), ''), {QUOTED_LINE}
    FROM (SELECT udcid, {FORMATTED_FIELDS} AS fields FROM ({STUDENT_ROSTER}))
), due AS (
    SELECT feed, sign_on_id, count(*) AS n, count(DISTINCT line) AS lines,
           count(DISTINCT line) FILTER (strlen(line) > 32765) AS long_lines
    FROM sent GROUP BY ALL
), loaded AS (
    SELECT 'workforce' AS feed, pers_net_id AS sign_on_id, count(*) AS n
    FROM ({WORKFORCE_FEED_READBACK}) GROUP BY ALL
    UNION ALL SELECT 'student', udcid, count(*) FROM ({STUDENT_FEED_READBACK}) GROUP BY ALL
)
SELECT coalesce(d.feed, l.feed) AS feed, coalesce(d.sign_on_id, l.sign_on_id) AS sign_on_id,
       coalesce(d.n, 0) AS roster_rows, coalesce(lines, 0) AS lines_due,
       coalesce(long_lines, 0) AS lines_set_aside, coalesce(l.n, 0) AS records_loaded,
       if(l.n IS NULL, 'missing',
          ['partial', 'complete', 'surplus'][sign(records_loaded - lines_due) + 2]) AS outcome
FROM due d FULL JOIN loaded l ON d.feed = l.feed AND d.sign_on_id IS NOT DISTINCT FROM l.sign_on_id
"""

STALE_MEMBERS = f"""
WITH members AS (
    SELECT 'workforce' AS feed, pidm FROM ({WORKFORCE_EXCLUSION_REASONS}) WHERE reason = 'included'
    UNION SELECT 'student', pidm FROM ({STUDENT_ROSTER})
), described AS (
    SELECT feed, m.pidm, empl_status,
           (SELECT max(term_code) FROM {LIVE_REGISTRATIONS} r WHERE r.pidm = m.pidm)
               AS last_live_term,
           EXISTS (FROM members o WHERE o.pidm = m.pidm AND o.feed <> m.feed) AS in_other_feed
    FROM members m LEFT JOIN {PERSONS} p ON p.pidm = m.pidm
)
FROM described
WHERE if(feed = 'workforce', empl_status = 'A', last_live_term >= '202530') IS NOT TRUE
"""
