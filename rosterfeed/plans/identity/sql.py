"""DuckDB reference SQL for the identity queries."""

from rosterfeed.plans.sql import CONTACTS, CURRENT_NAMES, NAMES, PERSONS

FORMER_ID_CROSSWALK = f"""
WITH claims AS (
    SELECT public_id, pidm, change_ind IS NULL AS is_current FROM {NAMES}
    WHERE public_id IS NOT NULL
    QUALIFY is_current = max(change_ind IS NULL) OVER (PARTITION BY public_id)
), ids AS (
    SELECT public_id, is_current, count(DISTINCT pidm) AS holders,
           if(holders = 1, min(pidm), NULL) AS pidm
    FROM claims GROUP BY public_id, is_current
), people AS (
    SELECT pidm, if(count(DISTINCT public_id) = 1, min(public_id), NULL) AS current_id,
           min(udc_id) AS udc_id
    FROM {CURRENT_NAMES} LEFT JOIN {PERSONS} USING (pidm) GROUP BY pidm
)
SELECT ids.*, current_id, udc_id FROM ids LEFT JOIN people USING (pidm)
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE held AS (
    FROM (
        SELECT pidm, 'p' || public_id AS identifier FROM {NAMES}
        UNION SELECT pidm, 'u' || udc_id FROM {PERSONS}
        UNION SELECT pidm, 'e' || nullif(lower(trim(email_address, ' ')), '') FROM {CONTACTS}
              WHERE kind = 'EMAIL'
    ) QUALIFY count(*) OVER (PARTITION BY identifier) <= 10
), links AS (
    SELECT DISTINCT a.pidm AS one, b.pidm AS other FROM held a JOIN held b USING (identifier)
), reach(pidm, member) AS (
    SELECT pidm, pidm FROM (
        SELECT pidm FROM persons UNION SELECT pidm FROM person_names UNION SELECT pidm FROM contacts
    )
    UNION
    SELECT pidm, other FROM reach JOIN links ON one = member
)
SELECT pidm, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY pidm
"""
