"""Reference SQL (DuckDB dialect) for reports over the landed liveboard table.

Restates the rules of :mod:`quaywatch.plans.landing` and the landing queries of
:mod:`quaywatch.plans.liveboard` for comparison in tests.
"""

COMPACTED_CTE = r"""
compacted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY "timestamp", id, vehicle
      ORDER BY (polled_at_arr IS NOT NULL AND polled_at_dep IS NOT NULL) DESC,
               polled_at_dep DESC NULLS LAST, polled_at_arr DESC NULLS LAST,
               loaded_at DESC NULLS LAST, batch_id DESC NULLS LAST, platform ASC NULLS LAST) AS rn
    FROM liveboard_rows)
  WHERE rn = 1
)"""

TABLE_COLUMNS = """loaded_at, "timestamp", id, name, locationx, locationy, vehicle, platform, idarr, namearr,
       locationxarr, locationyarr, delayarr, timearr, iddep, namedep, locationxdep, locationydep, delaydep,
       timedep, loaded_at_df"""

LIVEBOARD_COMPACTION_SQL = "WITH " + COMPACTED_CTE + "\nSELECT " + TABLE_COLUMNS + " FROM compacted"

TABLE_COUNT_SQL = "WITH " + COMPACTED_CTE + "\nSELECT count(id) AS \"rows\" FROM compacted"

TABLE_PREVIEW_SQL = "WITH " + COMPACTED_CTE + r"""
SELECT "timestamp", id, vehicle, platform, delayarr, delaydep, loaded_at
FROM compacted ORDER BY "timestamp", id, vehicle LIMIT 10
"""

LANDING_DUPLICATES_SQL = r"""
SELECT "timestamp", id, vehicle, count(*) AS "rows",
       count(DISTINCT (loaded_at, "timestamp", id, name, locationx, locationy, vehicle, platform, idarr, namearr,
                       locationxarr, locationyarr, delayarr, timearr, iddep, namedep, locationxdep, locationydep,
                       delaydep, timedep, loaded_at_df, polled_at_arr, polled_at_dep, batch_id)) AS distinct_rows,
       count(DISTINCT batch_id) AS batches
FROM liveboard_rows
GROUP BY "timestamp", id, vehicle
HAVING count(*) > 1
"""

JOIN_WAIT_TIME_SQL = r"""
SELECT id, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour, count(*) AS "rows",
       avg((epoch_us(loaded_at) - epoch_us(loaded_at_df)) / 1e6) AS avg_wait_s,
       max((epoch_us(loaded_at) - epoch_us(loaded_at_df)) / 1e6) AS max_wait_s,
       count(*) FILTER (WHERE polled_at_arr IS NULL OR polled_at_dep IS NULL) AS one_sided
FROM liveboard_rows
GROUP BY 1, 2
"""

DATA_FRESHNESS_SQL = r"""
WITH f AS (
  SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour,
         (epoch_us(loaded_at) - epoch_us("timestamp")) / 1e6 AS fresh_s
  FROM liveboard_rows
), r AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY fresh_s) AS k, count(*) OVER (PARTITION BY hour) AS n
  FROM f
)
SELECT hour, max(n) AS "rows", avg(fresh_s) AS avg_fresh_s, max(fresh_s) AS max_fresh_s,
       max(fresh_s) FILTER (WHERE k = CAST(ceil(0.95 * n) AS BIGINT)) AS p95_fresh_s
FROM r GROUP BY hour
"""

DELAY_PROPAGATION_SQL = "WITH " + COMPACTED_CTE + r"""
SELECT id, count(*) AS "rows", avg(delaydep - delayarr) AS avg_change,
       count(*) FILTER (WHERE delaydep > delayarr) AS gained,
       count(*) FILTER (WHERE delaydep < delayarr) AS recovered
FROM compacted WHERE delayarr IS NOT NULL AND delaydep IS NOT NULL
GROUP BY id
"""
