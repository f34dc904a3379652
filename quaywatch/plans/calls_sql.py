"""Reference SQL (DuckDB dialect) for the train-call reports of :mod:`quaywatch.plans.calls`."""

from quaywatch.plans.liveboard_sql import ENTRIES_CTE

CALLS_CTE = ENTRIES_CTE + r""",
call_entries AS (
  SELECT * FROM entries WHERE station_id IS NOT NULL AND vehicle IS NOT NULL AND sched_time IS NOT NULL
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, direction, vehicle, sched_time
                                 ORDER BY poll_time DESC, published DESC, "partition" DESC, "offset" DESC,
                                          pos DESC) AS rn
    FROM call_entries) WHERE rn = 1
), finals AS (
  SELECT station_id, direction, vehicle, sched_time, delay AS final_delay FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, direction, vehicle, sched_time
                                 ORDER BY poll_time DESC, published DESC, "partition" DESC, "offset" DESC,
                                          pos DESC) AS rn
    FROM call_entries WHERE delay IS NOT NULL) WHERE rn = 1
), summary AS (
  SELECT station_id, direction, vehicle, sched_time, min(poll_time) AS first_seen, max(poll_time) AS last_seen,
         count(DISTINCT poll_time) AS polls, max(delay) AS max_delay,
         bool_or(coalesce(canceled, false)) AS was_canceled
  FROM call_entries GROUP BY 1, 2, 3, 4
), calls AS (
  SELECT s.*, f.final_delay, l.platform, l.far_id, l.far_name, l.vehicle_type, l.is_extra
  FROM summary s
  JOIN latest l USING (station_id, direction, vehicle, sched_time)
  LEFT JOIN finals f USING (station_id, direction, vehicle, sched_time)
)"""

DAY = "CAST(to_timestamp(floor(epoch(sched_time) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE)"
HOUR = "to_timestamp(floor(epoch(sched_time) / 3600) * 3600)"

TRAIN_CALLS_SQL = "WITH " + CALLS_CTE + r"""
SELECT station_id, direction, vehicle, sched_time, first_seen, last_seen, polls, final_delay, max_delay,
       platform, was_canceled
FROM calls
"""

DELAY_BY_STATION_HOUR_SQL = "WITH " + CALLS_CTE + f"""
SELECT station_id, direction, {HOUR} AS hour, count(*) AS calls,
       count(*) FILTER (WHERE final_delay >= 60) AS delayed, avg(final_delay) AS avg_delay,
       max(final_delay) AS max_delay
FROM calls GROUP BY 1, 2, 3
"""

PUNCTUALITY_DAILY_SQL = "WITH " + CALLS_CTE + f"""
SELECT station_id, direction, {DAY} AS day, count(*) AS calls,
       count(*) FILTER (WHERE final_delay < 300) AS on_time,
       count(*) FILTER (WHERE final_delay < 300) / count(*) AS share
FROM calls WHERE final_delay IS NOT NULL AND NOT was_canceled GROUP BY 1, 2, 3
"""

TOP_DELAYED_CALLS_SQL = "WITH " + CALLS_CTE + f"""
SELECT day, CAST(rnk AS INTEGER) AS rank, station_id, direction, vehicle, sched_time, final_delay FROM (
  SELECT {DAY} AS day, rank() OVER (PARTITION BY {DAY} ORDER BY final_delay DESC) AS rnk, *
  FROM calls WHERE final_delay IS NOT NULL)
WHERE rnk <= 20
"""

BUSIEST_STATIONS_SQL = "WITH " + CALLS_CTE + f""",
per_day AS (SELECT {DAY} AS day, station_id, count(*) AS calls FROM calls GROUP BY 1, 2)
SELECT day, station_id, calls, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, dense_rank() OVER (PARTITION BY day ORDER BY calls DESC) AS rnk FROM per_day)
WHERE rnk <= 10
"""

VEHICLE_TYPE_MIX_SQL = "WITH " + CALLS_CTE + r"""
SELECT station_id, direction, vehicle_type, count(*) AS calls, count(*) FILTER (WHERE is_extra) AS extra
FROM calls GROUP BY 1, 2, 3
"""

ORIGIN_DESTINATION_COUNTS_SQL = "WITH " + CALLS_CTE + r"""
SELECT station_id, direction, far_id, count(*) AS calls, avg(final_delay) AS avg_final_delay
FROM calls WHERE far_id IS NOT NULL GROUP BY 1, 2, 3
"""

CANCELLATIONS_DAILY_SQL = "WITH " + CALLS_CTE + f"""
SELECT station_id, direction, {DAY} AS day, count(*) AS calls, count(*) FILTER (WHERE was_canceled) AS canceled
FROM calls GROUP BY 1, 2, 3
"""

DELAY_ROLLUP_SQL = "WITH " + CALLS_CTE + f"""
SELECT CASE GROUPING(station_id, direction, day) WHEN 0 THEN 'station_direction_day'
            WHEN 3 THEN 'station' ELSE 'all' END AS level,
       station_id, direction, day, count(*) AS calls,
       coalesce(sum(final_delay), 0)::BIGINT AS delay_sum,
       count(*) FILTER (WHERE final_delay >= 60) AS delayed
FROM (SELECT *, {DAY} AS day FROM calls)
GROUP BY GROUPING SETS ((station_id, direction, day), (station_id), ())
"""

PLATFORM_OCCUPANCY_SQL = "WITH " + CALLS_CTE + f"""
SELECT station_id, platform, {HOUR} AS hour, count(DISTINCT vehicle) AS trains, count(*) AS calls
FROM calls WHERE platform IS NOT NULL GROUP BY 1, 2, 3
"""

DELAY_RANK_DAILY_SQL = "WITH " + CALLS_CTE + f""",
per AS (SELECT {DAY} AS day, station_id, count(*) AS calls, avg(final_delay) AS avg_delay
        FROM calls WHERE direction = 'departure' AND final_delay IS NOT NULL GROUP BY 1, 2)
SELECT day, station_id, calls, avg_delay,
       CAST(rank() OVER (PARTITION BY day ORDER BY avg_delay DESC) AS INTEGER) AS rank
FROM per
"""

DELAY_CHANGE_EVENTS_SQL = "WITH " + CALLS_CTE + r"""
SELECT station_id, direction, vehicle, sched_time, poll_time, old_delay, delay AS new_delay FROM (
  SELECT *, lag(delay) OVER (PARTITION BY station_id, direction, vehicle, sched_time
                             ORDER BY poll_time, published, "partition", "offset", pos) AS old_delay
  FROM call_entries WHERE delay IS NOT NULL)
WHERE old_delay IS NOT NULL AND old_delay <> delay
"""

TRANSFER_CONNECTIONS_SQL = "WITH " + CALLS_CTE + r""",
x AS (SELECT *, sched_time + to_seconds(coalesce(final_delay, 0)) AS expected FROM calls WHERE NOT was_canceled)
SELECT a.station_id, a.vehicle AS arr_vehicle, a.expected AS arr_expected, d.vehicle AS dep_vehicle,
       d.expected AS dep_expected, CAST(epoch(d.expected) - epoch(a.expected) AS BIGINT) AS slack_s
FROM x a JOIN x d ON a.station_id = d.station_id AND a.direction = 'arrival' AND d.direction = 'departure'
 AND a.vehicle <> d.vehicle
 AND epoch(d.expected) - epoch(a.expected) BETWEEN 120 AND 900
"""

DELAY_ANOMALIES_SQL = "WITH " + CALLS_CTE + f""",
h AS (SELECT station_id, direction, {HOUR} AS hour, avg(final_delay) AS avg_delay
      FROM calls GROUP BY 1, 2, 3 HAVING avg(final_delay) IS NOT NULL),
s AS (SELECT station_id, direction, avg(avg_delay) AS mu, stddev_pop(avg_delay) AS sigma FROM h GROUP BY 1, 2)
SELECT h.station_id, h.direction, h.hour, h.avg_delay, s.mu, s.sigma, (h.avg_delay - s.mu) / s.sigma AS z
FROM h JOIN s USING (station_id, direction)
WHERE s.sigma > 0 AND (h.avg_delay - s.mu) / s.sigma >= 3
"""

DELAY_HISTOGRAM_SQL = "WITH " + CALLS_CTE + r"""
SELECT station_id, direction,
       CASE WHEN final_delay IS NULL THEN 'unknown' WHEN final_delay < 0 THEN 'early'
            WHEN final_delay < 60 THEN 'on_time' WHEN final_delay < 300 THEN '1-5m'
            WHEN final_delay < 900 THEN '5-15m' WHEN final_delay < 1800 THEN '15-30m' ELSE '30m+' END AS bucket,
       count(*) AS calls
FROM calls GROUP BY 1, 2, 3
"""

VEHICLE_TRAJECTORIES_SQL = "WITH " + CALLS_CTE + f"""
SELECT vehicle, {DAY} AS day, CAST(count(*) AS INTEGER) AS calls,
       list(station_id ORDER BY sched_time, direction <> 'arrival', station_id) AS stations,
       list(sched_time ORDER BY sched_time, direction <> 'arrival', station_id) AS times
FROM calls GROUP BY 1, 2
"""
