"""DuckDB reference SQL for the enrolment queries."""

from rosterfeed.plans.sql import CURRICULA, LIVE_REGISTRATIONS, STUDENT_TERMS
from rosterfeed.plans.students.population import LISTED_PROGRAMS

REGISTRATION_STANDING = f"""
WITH taken AS (
    SELECT DISTINCT ON (pidm, term_code, course_code) * FROM {LIVE_REGISTRATIONS}
    WHERE term_code IS NOT NULL AND course_code IS NOT NULL ORDER BY credit_hr DESC NULLS LAST
), loads AS (
    SELECT pidm, term_code, count(*) AS courses, coalesce(sum(credit_hr), 0)::BIGINT AS credits
    FROM taken GROUP BY pidm, term_code
)
SELECT DISTINCT ON (l.pidm, term_code) l.*, term_code_eff, stst_code, coll_code_1 AS college,
       levl_code
FROM loads l LEFT JOIN {STUDENT_TERMS} s ON s.pidm = l.pidm AND term_code_eff <= term_code
ORDER BY term_code_eff DESC, stst_code, coll_code_1, levl_code
"""

ENROLMENT_CENSUS = f"""
SELECT grouping(t, c, l)::INT AS rolled_up, coalesce(t, 'ALL') AS term_code,
       coalesce(c, 'ALL') AS college, coalesce(l, 'ALL') AS levl_code,
       count(DISTINCT pidm) AS students, count(*) AS enrolments, sum(credits)::BIGINT AS credits
FROM (SELECT pidm, credits, term_code AS t, coalesce(college, '(none)') AS c,
             coalesce(levl_code, '(none)') AS l FROM ({REGISTRATION_STANDING}))
GROUP BY CUBE (t, c, l) HAVING count(*) > 0
"""

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT pidm, cohort_term, count(*) OVER (PARTITION BY cohort_term) AS cohort_size
    FROM (SELECT pidm, min(term_code) AS cohort_term FROM {LIVE_REGISTRATIONS} GROUP BY pidm)
)
SELECT cohort_term, term_code, count(DISTINCT pidm) AS students, cohort_size,
       students / cohort_size AS retained_share
FROM {LIVE_REGISTRATIONS} JOIN cohorts USING (pidm)
WHERE term_code IS NOT NULL GROUP BY cohort_term, term_code, cohort_size
"""

EXACT_DISTINCT_REGISTRANTS = f"""
SELECT ['course_year', 'course', 'year', 'total'][grouping(c, y) + 1] AS grain,
       coalesce(c, 'ALL') AS course_code, coalesce(y, 'ALL') AS term_year,
       count(DISTINCT pidm) AS students
FROM (SELECT pidm, course_code AS c, term_code[1:4] AS y FROM {LIVE_REGISTRATIONS})
WHERE c IS NOT NULL AND y IS NOT NULL GROUP BY CUBE (c, y) HAVING count(*) > 0
"""

PROGRAM_SWITCHES = f"""
WITH versions AS (
    SELECT pidm, min(program_code) AS to_program, lag(min(program_code)) OVER (
        PARTITION BY pidm ORDER BY activity_date::DATE, seqno) AS from_program
    FROM {CURRICULA}
    WHERE cact_code = 'ACTIVE' AND program_code IS NOT NULL AND activity_date IS NOT NULL
      AND seqno IS NOT NULL
    GROUP BY pidm, activity_date::DATE, seqno
)
SELECT from_program, to_program, count(*) AS switches, count(DISTINCT pidm) AS people,
       ['outside', 'in', 'out', 'within'][
           1 + (to_program IN {LISTED_PROGRAMS})::INT + 2 * (from_program IN {LISTED_PROGRAMS})::INT
       ] AS direction
FROM versions WHERE from_program <> to_program GROUP BY from_program, to_program
"""
