"""Reference SQL (DuckDB dialect) for the polling queries of :mod:`quaywatch.plans.polling`."""

GOOD = "(status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'OBJECT' END, false))"

CHOSEN_CTE = r"""
chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_at, station_id, direction
                                 ORDER BY attempt DESC, request_id DESC) AS rn
    FROM poll_responses WHERE """ + GOOD + r""")
  WHERE rn = 1
), pairs AS (
  SELECT run_at, station_id,
         max(request_id) FILTER (WHERE direction = 'arrival') AS arrival_request_id,
         max(request_id) FILTER (WHERE direction = 'departure') AS departure_request_id
  FROM chosen GROUP BY run_at, station_id
  HAVING arrival_request_id IS NOT NULL AND departure_request_id IS NOT NULL
)"""

COMPLETE_PAIRS_SQL = "WITH " + CHOSEN_CTE + "\nSELECT * FROM pairs"

POLL_AND_PUBLISH_SQL = "WITH " + CHOSEN_CTE + r"""
SELECT c.run_at, c.station_id, c.direction AS "key", c.body AS "value", c.request_id
FROM chosen c SEMI JOIN pairs p ON c.run_at = p.run_at AND c.station_id = p.station_id
"""

ENCODE_MESSAGES_SQL = r"""
SELECT request_id, encode(direction) AS "key", encode(body) AS "value"
FROM poll_responses WHERE """ + GOOD

POLL_FAILURES_SQL = r"""
WITH k AS (
  SELECT *, CASE WHEN status IS NULL THEN 'timeout'
                 WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR)
                 WHEN NOT """ + GOOD + r""" THEN 'bad_body' END AS kind
  FROM poll_responses
), good AS (
  SELECT DISTINCT run_at, station_id, direction FROM poll_responses WHERE """ + GOOD + r"""
)
SELECT k.station_id, k.direction, k.kind, count(*) AS failures, count(DISTINCT k.run_at) AS runs,
       count(DISTINCT CASE WHEN g.run_at IS NOT NULL THEN k.run_at END) AS recovered
FROM k LEFT JOIN good g ON k.run_at = g.run_at AND k.station_id = g.station_id AND k.direction = g.direction
WHERE k.kind IS NOT NULL
GROUP BY 1, 2, 3
"""

POLL_LATENCY_SQL = r"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, direction ORDER BY elapsed_ms) AS k,
         count(*) OVER (PARTITION BY station_id, direction) AS n
  FROM poll_responses
)
SELECT station_id, direction, max(n) AS requests,
       max(elapsed_ms) FILTER (WHERE k = CAST(ceil(0.5 * n) AS BIGINT)) AS p50_ms,
       max(elapsed_ms) FILTER (WHERE k = CAST(ceil(0.95 * n) AS BIGINT)) AS p95_ms,
       max(elapsed_ms) AS max_ms, count(*) FILTER (WHERE status IS NULL) AS timeouts
FROM r GROUP BY 1, 2
"""

POLL_REQUESTS_SQL = r"""
WITH v AS (
  SELECT *, list_version // 1000000 AS poller FROM poll_stations WHERE effective_from <= now()
), cur AS (
  SELECT poller, list_version FROM (
    SELECT poller, list_version, row_number() OVER (PARTITION BY poller ORDER BY effective_from DESC,
                                                    list_version DESC) AS rn FROM v) WHERE rn = 1
), listed AS (
  SELECT DISTINCT v.list_version, v.station_id FROM v JOIN cur USING (list_version)
  WHERE v.station_id IS NOT NULL
)
SELECT list_version, station_id, d.direction,
       '?id=' || station_id || '&arrdep=' || d.direction || '&format=json&alerts=true' AS endpoint
FROM listed CROSS JOIN (VALUES ('arrival'), ('departure')) AS d(direction)
"""

STATION_LIST_CHANGES_SQL = r"""
WITH s AS (SELECT *, list_version // 1000000 AS poller FROM poll_stations),
versions AS (SELECT DISTINCT poller, list_version, effective_from FROM s),
chain AS (
  SELECT * FROM (
    SELECT *, lag(list_version) OVER (PARTITION BY poller ORDER BY effective_from, list_version) AS prev_version
    FROM versions) WHERE prev_version IS NOT NULL
),
members AS (SELECT DISTINCT list_version, station_id FROM s WHERE station_id IS NOT NULL),
cur AS (SELECT c.list_version, c.effective_from, m.station_id FROM chain c JOIN members m USING (list_version)),
prev AS (SELECT c.list_version, c.effective_from, m.station_id
         FROM chain c JOIN members m ON m.list_version = c.prev_version)
SELECT list_version, effective_from, station_id, 'added' AS change FROM cur
WHERE NOT EXISTS (SELECT 1 FROM prev p WHERE p.list_version = cur.list_version AND p.station_id = cur.station_id)
UNION ALL
SELECT list_version, effective_from, station_id, 'removed' AS change FROM prev
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.list_version = prev.list_version AND c.station_id = prev.station_id)
"""
