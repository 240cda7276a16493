"""DuckDB reference SQL for the history queries."""

from rosterfeed.plans.sql import CONTRACTS, JOBS, NOW, ORGANISATIONS
from rosterfeed.plans.workforce.sql import (
    ELIGIBILITY_PREDICATE,
    OPEN_ASSIGNMENTS,
    versions_in_effect_sql,
)

_DATED_JOBS = f"(FROM {JOBS} WHERE posn IS NOT NULL AND suff IS NOT NULL AND effective_date IS NOT NULL)"

JOB_VALIDITY_INTERVALS = f"""
SELECT DISTINCT pidm, posn, suff, (dense_rank() OVER job)::INT AS version_no,
       effective_date AS valid_from,
       min(effective_date) OVER (job GROUPS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS valid_to,
       job_status, job_desc, orgn_code_ts, ecls_code
FROM {_DATED_JOBS} WINDOW job AS (PARTITION BY pidm, posn, suff ORDER BY effective_date)
"""

JOB_DEPARTMENT_AT_EFFECT = f"""
SELECT j.*, first(title ORDER BY eff_date DESC, title) AS department, count(code) AS matches
FROM (SELECT DISTINCT pidm, posn, suff, effective_date, orgn_code_ts FROM {_DATED_JOBS}) j
LEFT JOIN {ORGANISATIONS}
       ON code = orgn_code_ts AND eff_date <= effective_date AND effective_date < nchg_date
WHERE orgn_code_ts IS NOT NULL GROUP BY ALL
"""


def _job_variants_sql(jobs: str) -> str:
    return f"""(
        SELECT pidm, posn, suff,
               list_sort(list(DISTINCT [job_status, job_desc, orgn_code_ts, ecls_code])) AS forms
        FROM ({versions_in_effect_sql(NOW, jobs)}) WHERE {ELIGIBILITY_PREDICATE} GROUP BY ALL
    )"""


RETROACTIVE_JOB_CHANGES = f"""
SELECT pidm, posn, suff, finding, min(activity_date) AS first_recorded
FROM (
    SELECT pidm, posn, suff, CASE WHEN a.forms IS NULL THEN 'missed'
           WHEN b.forms IS NULL THEN 'wrongly_active' ELSE 'changed' END AS finding
    FROM {_job_variants_sql(f"(FROM {JOBS} WHERE (activity_date > {NOW}) IS NOT TRUE)")} a
    FULL JOIN {_job_variants_sql(JOBS)} b USING (pidm, posn, suff)
    WHERE a.forms IS DISTINCT FROM b.forms
) JOIN {JOBS} USING (pidm, posn, suff)
WHERE activity_date > {NOW} AND effective_date <= {NOW} GROUP BY ALL
"""

MONTHLY_HEADCOUNT = f"""
SELECT t::DATE AS month_start, code AS orgn_code, count(DISTINCT pidm) AS people,
       count(DISTINCT (pidm, posn, suff)) AS job_count,
       count(DISTINCT pidm) FILTER (contract_type = 'P') AS primary_people
FROM generate_series(TIMESTAMP '2020-01-01', {NOW}, INTERVAL 1 MONTH) months(t)
JOIN ({JOB_VALIDITY_INTERVALS}) ON valid_from <= t AND t < coalesce(valid_to, 'infinity')
JOIN {CONTRACTS} USING (pidm, posn, suff)
JOIN {ORGANISATIONS} ON code = orgn_code_ts AND eff_date <= t AND t < nchg_date
WHERE {ELIGIBILITY_PREDICATE} AND contract_type IN ('P', 'S') AND t < coalesce(end_date, 'infinity')
GROUP BY ALL
"""

EMPLOYMENT_SPELLS = f"""
WITH held AS (
    SELECT DISTINCT pidm, posn, suff, valid_from, coalesce(valid_to, 'infinity') AS until
    FROM ({JOB_VALIDITY_INTERVALS}) WHERE {ELIGIBILITY_PREDICATE}
), starts AS (
    SELECT DISTINCT pidm, valid_from AS spell_start FROM held h WHERE NOT EXISTS (
        FROM held e
        WHERE e.pidm = h.pidm AND e.valid_from < h.valid_from AND e.until >= h.valid_from)
), spells AS (
    SELECT h.pidm, spell_start, nullif(max(until), 'infinity') AS spell_end,
           count(DISTINCT (posn, suff)) AS job_count
    FROM held h ASOF JOIN starts s ON h.pidm = s.pidm AND valid_from >= spell_start
    GROUP BY h.pidm, spell_start
)
SELECT pidm, (row_number() OVER person)::INT AS spell_no, spell_start, spell_end, job_count,
       (spell_start::DATE - (lag(spell_end) OVER person)::DATE)::INT AS gap_days
FROM spells WINDOW person AS (PARTITION BY pidm ORDER BY spell_start)
"""

DEPARTMENT_TRANSFERS = f"""
WITH placed AS (
    SELECT DISTINCT ON (pidm, posn, suff, effective_date) * FROM {_DATED_JOBS}
    WHERE orgn_code_ts IS NOT NULL ORDER BY activity_date DESC NULLS LAST, orgn_code_ts
)
SELECT year(effective_date)::INT AS move_year, from_orgn, orgn_code_ts AS to_orgn,
       count(*) AS moves, count(DISTINCT pidm) AS people
FROM (SELECT *, lag(orgn_code_ts) OVER (PARTITION BY pidm, posn, suff ORDER BY effective_date)
                AS from_orgn FROM placed)
WHERE from_orgn <> orgn_code_ts GROUP BY ALL
"""


def _segments_sql(intervals: str, depth_expr: str, label_expr: str) -> str:
    """Build SQL that splits intervals (owner, opens, closes) into segments with the same label.

    The overlap depth and its label are evaluated at each interval endpoint.
    """
    return f"""(
        WITH spans AS ({intervals}),
        probes AS (SELECT DISTINCT owner, unnest([opens, closes]) AS t FROM spans),
        depths AS (
            SELECT p.owner, t, {depth_expr} AS n FROM probes p
            LEFT JOIN spans s ON s.owner = p.owner AND opens <= t AND t < closes GROUP BY ALL
        ), labelled AS (
            SELECT *, {label_expr} AS tag, lead(t) OVER (PARTITION BY owner ORDER BY t) AS until
            FROM depths QUALIFY until IS NOT NULL
        )
        SELECT owner, tag, min(t) AS stretch_start, max(until) AS stretch_end, max(n) AS peak
        FROM (SELECT *, row_number() OVER (PARTITION BY owner ORDER BY t)
                        - row_number() OVER (PARTITION BY owner, tag ORDER BY t) AS series
              FROM labelled)
        GROUP BY owner, tag, series
    )"""


_PRIMARY_SPANS = f"""
SELECT pidm AS owner, [posn, suff] AS job, begin_date AS opens,
       coalesce(end_date, 'infinity') AS closes
FROM {CONTRACTS}
WHERE contract_type = 'P' AND posn IS NOT NULL AND suff IS NOT NULL AND opens < closes
"""

PRIMARY_CONTRACT_OVERLAPS = f"""
SELECT owner AS pidm, stretch_start AS overlap_start,
       nullif(stretch_end, 'infinity') AS overlap_end, peak AS most_jobs
FROM {_segments_sql(_PRIMARY_SPANS, "count(DISTINCT job)", "n > 1")} WHERE tag
"""

_ORGANISATION_SPANS = f"""
SELECT code AS owner, eff_date AS opens, nchg_date AS closes FROM {ORGANISATIONS}
WHERE opens < closes
"""

ORGANISATION_INTERVAL_AUDIT = f"""
SELECT owner AS orgn_code, stretch_start, stretch_end, if(tag = 0, 'gap', 'overlap') AS problem,
       (SELECT count(DISTINCT (pidm, posn, suff, effective_date)) FROM {JOBS}
        WHERE orgn_code_ts = owner AND stretch_start <= effective_date
          AND effective_date < stretch_end) AS job_versions
FROM {_segments_sql(_ORGANISATION_SPANS, "count(opens)", "least(n, 2)")} WHERE tag <> 1
"""

ORGANISATION_HEADCOUNT_ROLLUP = f"""
WITH RECURSIVE units AS (
    SELECT DISTINCT ON (code) code, parent_code FROM {ORGANISATIONS}
    WHERE eff_date <= {NOW} AND {NOW} < nchg_date ORDER BY eff_date DESC, parent_code
), reach(below, above) AS (
    SELECT code, code FROM units
    UNION
    SELECT below, p.code FROM reach JOIN units u ON u.code = above
    JOIN units p ON p.code = u.parent_code
)
SELECT above AS orgn_code,
       (SELECT count(*) - 1 FROM reach up WHERE up.below = r.above)::INT AS ancestors,
       count(DISTINCT pidm) FILTER (below = above) AS own_people,
       count(DISTINCT pidm) AS total_people
FROM reach r LEFT JOIN ({OPEN_ASSIGNMENTS}) a ON a.orgn_code = below GROUP BY above
"""

REPORTING_CHAINS = f"""
WITH RECURSIVE employees AS (
    SELECT pidm, min(supervisor_pidm) FILTER (supervisor_pidm <> pidm) AS supervisor_pidm
    FROM ({versions_in_effect_sql(NOW)}) WHERE {ELIGIBILITY_PREDICATE} GROUP BY pidm
), tops AS (
    SELECT coalesce(supervisor_pidm, pidm) AS pidm FROM employees
    EXCEPT SELECT pidm FROM employees WHERE supervisor_pidm IS NOT NULL
), chains(pidm, top_pidm, chain_length) AS (
    SELECT pidm, pidm, 0 FROM tops
    UNION ALL
    SELECT e.pidm, top_pidm, chain_length + 1
    FROM chains c JOIN employees e ON e.supervisor_pidm = c.pidm
)
SELECT *, top_pidm IS NULL AS in_loop FROM employees LEFT JOIN chains USING (pidm)
"""
