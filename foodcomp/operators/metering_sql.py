"""DuckDB formulations of the metering results over ``api_requests`` and
``api_keys`` registered as views; used to test the Spark plans.

Here the quota is the direct rule: rank every request of a (key, day) by
(ts, request_id) and admit the first ``limit``."""

from foodcomp.functions.text import WHITESPACE_CHARS

_WS_LIT = "'" + WHITESPACE_CHARS + "'"

LOG_CTES = f"""
WITH dedup AS (
  SELECT * FROM api_requests WHERE request_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
),
log AS (
  SELECT request_id, ts, ts::DATE AS day, received_at,
         CASE WHEN starts_with("authorization", 'Bearer ')
              THEN nullif(trim(replace("authorization", 'Bearer ', ''), {_WS_LIT}), '') END AS api_key,
         endpoint
  FROM dedup
),
keys AS (
  SELECT api_key, plan,
         CASE plan WHEN 'free' THEN 100 WHEN 'developer' THEN 10000 WHEN 'pro' THEN 100000
                   WHEN 'admin' THEN 999999999 ELSE 100 END AS lim
  FROM api_keys
),
decided AS (
  SELECT l.request_id, l.api_key, l.day, k.plan,
         CASE WHEN l.api_key IS NULL THEN 'anonymous'
              WHEN k.api_key IS NULL THEN 'invalid'
              WHEN row_number() OVER (PARTITION BY l.api_key, l.day ORDER BY l.ts, l.request_id)
                   <= k.lim THEN 'admitted'
              ELSE 'rejected' END AS decision
  FROM log l LEFT JOIN keys k ON l.api_key = k.api_key
)
"""

REQUEST_LOG_INGEST_SQL = LOG_CTES + "SELECT * FROM log"

QUOTA_DECISIONS_SQL = LOG_CTES + """
SELECT request_id, api_key, day,
       CASE WHEN decision IN ('admitted', 'rejected') THEN plan END AS plan, decision
FROM decided"""

DAILY_QUOTA_SUMMARY_SQL = LOG_CTES + """
SELECT day, CASE WHEN decision IN ('admitted', 'rejected') THEN plan END AS plan, decision,
       count(*) AS requests, count(DISTINCT api_key) AS keys
FROM decided GROUP BY ALL"""

ENDPOINT_DAILY_USAGE_SQL = LOG_CTES + """
SELECT day, endpoint, count(*) AS requests, count(DISTINCT api_key) AS keyed_callers,
       count(*) FILTER (WHERE api_key IS NULL) AS anonymous
FROM log GROUP BY day, endpoint"""

LATE_REQUEST_SUMMARY_SQL = LOG_CTES + """
SELECT day, count(*) AS requests,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late_requests,
       (max(epoch_us(received_at) - epoch_us(ts)) // 1000000)::BIGINT AS max_delay_seconds
FROM log GROUP BY day"""

KEY_ACTIVITY_AUDIT_SQL = LOG_CTES + """,
used AS (
  SELECT api_key, count(*) AS requests, min(ts) AS first_use, max(ts) AS last_use
  FROM log WHERE api_key IS NOT NULL GROUP BY api_key
)
SELECT coalesce(k.api_key, u.api_key) AS api_key, k.api_key IS NOT NULL AS known, k.plan,
       coalesce(u.requests, 0) AS requests, u.first_use, u.last_use,
       CASE WHEN k.api_key IS NOT NULL AND u.first_use IS NOT NULL
            THEN u.first_use < k.created_at END AS used_before_created,
       CASE WHEN k.api_key IS NOT NULL
            THEN k.plan NOT IN ('free', 'developer', 'pro', 'admin') END AS nonstandard_plan
FROM api_keys k FULL OUTER JOIN used u ON k.api_key = u.api_key"""

QUOTA_USAGE_SQL = LOG_CTES + """,
used AS (SELECT api_key, count(*) AS n FROM decided
         WHERE day = DATE '2026-11-15' AND decision = 'admitted' GROUP BY api_key)
SELECT row_number() OVER (ORDER BY a.created_at DESC, a.api_key) AS position,
       '...' || right(a.api_key, 4) AS key_hint, a.plan, k.lim AS "limit",
       coalesce(u.n, 0) AS requests_on_day, a.label, a.email, a.created_at
FROM api_keys a JOIN keys k ON a.api_key = k.api_key LEFT JOIN used u ON a.api_key = u.api_key"""

QUOTA_STREAM_SQL = LOG_CTES + """,
ordered AS (
  SELECT l.*, max(ts) OVER (ORDER BY received_at, request_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM log l
),
flagged AS (SELECT *, coalesce(ts < prior - INTERVAL 2 HOUR, false) AS late FROM ordered),
counted AS (
  SELECT f.request_id, f.api_key, f.day,
         CASE WHEN row_number() OVER (PARTITION BY f.api_key, f.day ORDER BY f.received_at, f.request_id)
                   <= k.lim THEN 'admitted' ELSE 'rejected' END AS decision
  FROM flagged f JOIN keys k ON f.api_key = k.api_key
  WHERE NOT f.late
)
SELECT request_id, api_key, day, 'late' AS decision FROM flagged WHERE late
UNION ALL
SELECT request_id, api_key, day, 'anonymous' FROM flagged WHERE NOT late AND api_key IS NULL
UNION ALL
SELECT f.request_id, f.api_key, f.day, 'invalid' FROM flagged f
WHERE NOT f.late AND f.api_key IS NOT NULL AND f.api_key NOT IN (SELECT api_key FROM keys)
UNION ALL
SELECT * FROM counted"""
