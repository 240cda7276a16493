"""DuckDB SQL reference implementations of the ledger queries."""

from rosterfeed.plans.sql import CALLS, LEDGER, NOW

LEDGER_WITH_REQUESTS = f"""
SELECT * FROM {LEDGER}
UNION ALL
SELECT state_code, called_at, NULL, NULL FROM {CALLS}
WHERE call_type = 'register' AND state_code IS NOT NULL
"""

STATE_VERDICTS = f"""
SELECT *, if(pending_rows = 1, 'Valid', 'Invalid') AS verdict
FROM (
    SELECT call_id, state_code,
           (SELECT count(*) FROM ({LEDGER_WITH_REQUESTS}) l
            WHERE l.state_code = c.state_code AND l.access_token IS NULL) AS pending_rows
    FROM {CALLS} c WHERE call_type = 'check'
)
"""

FULFILLED_LEDGER = f"""
WITH fulfils AS (FROM {CALLS} WHERE call_type = 'fulfil'),
kept AS (
    SELECT *, access_token IS NULL
              AND count(*) FILTER (access_token IS NULL) OVER (PARTITION BY state_code) = 1 AS sole
    FROM ({LEDGER_WITH_REQUESTS})
    WHERE (entered_dt < (SELECT max(called_at) FROM fulfils) - INTERVAL 30 DAY) IS NOT TRUE
), earliest AS (
    SELECT DISTINCT ON (state_code) * FROM fulfils WHERE access_token IS NOT NULL
    ORDER BY state_code, called_at, call_id
)
SELECT k.state_code, entered_dt, coalesce(g.access_token, k.access_token) AS access_token,
       coalesce(g.called_at + INTERVAL 85536 SECOND, expire_dt) AS expire_dt
FROM kept k LEFT JOIN earliest g ON g.state_code = if(sole, k.state_code, NULL)
"""

PURGED_LEDGER = (
    f"SELECT * FROM {LEDGER} WHERE (entered_dt < {NOW} - INTERVAL 30 DAY) IS NOT TRUE"
)

ACTIVE_TOKEN = f"""
SELECT count(*) AS active_rows,
       coalesce(last(access_token ORDER BY expire_dt, access_token), 'NoActive') AS access_token
FROM {LEDGER} WHERE access_token IS NOT NULL AND expire_dt > {NOW}
"""

COVERAGE_STRETCHES = f"""
WITH expiries AS (
    SELECT DISTINCT expire_dt AS t FROM {LEDGER}
    WHERE access_token IS NOT NULL AND expire_dt IS NOT NULL
), islands AS (
    SELECT min(t) - INTERVAL 85536 SECOND AS opens, max(t) AS closes
    FROM (SELECT t, count(*) FILTER (apart) OVER (ORDER BY t) AS island
          FROM (SELECT t, t - INTERVAL 85536 SECOND > lag(t) OVER (ORDER BY t) AS apart
                FROM expiries))
    GROUP BY island
), pieces AS (
    SELECT opens AS stretch_start, closes AS stretch_end, true AS covered FROM islands
    UNION ALL SELECT closes, lead(opens) OVER (ORDER BY opens), false FROM islands
)
SELECT stretch_start, stretch_end, covered, count(entered_dt) AS requests
FROM pieces LEFT JOIN {LEDGER} ON stretch_start <= entered_dt AND entered_dt < stretch_end
WHERE stretch_end IS NOT NULL GROUP BY ALL
"""

BLOCKED_STATES = f"""
SELECT state_code, count(*) AS pending_rows,
       list(entered_dt ORDER BY entered_dt DESC NULLS FIRST)[2] + INTERVAL 30 DAY AS clears_after
FROM ({LEDGER_WITH_REQUESTS}) WHERE access_token IS NULL AND state_code IS NOT NULL
GROUP BY state_code HAVING count(*) > 1
"""

HANDSHAKE_FUNNEL = f"""
WITH started AS (
    SELECT *, min(called_at) FILTER (call_type = 'register') OVER (PARTITION BY state_code) AS t0
    FROM {CALLS} WHERE state_code IS NOT NULL
), verified AS (
    SELECT *, min(called_at) FILTER (call_type = 'check' AND called_at >= t0)
              OVER (PARTITION BY state_code) AS t1
    FROM started
), states AS (
    SELECT t0, t1, min(called_at) FILTER (
        call_type = 'fulfil' AND access_token IS NOT NULL AND called_at >= t1) AS t2
    FROM verified WHERE t0 IS NOT NULL GROUP BY state_code, t0, t1
)
SELECT t0::DATE AS start_day, count(*) AS registered, count(t1) AS checked, count(t2) AS granted,
       median(epoch_us(t2) - epoch_us(t0)) / 1e6 AS median_seconds
FROM states GROUP BY start_day
"""
