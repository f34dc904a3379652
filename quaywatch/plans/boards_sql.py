"""Reference SQL (DuckDB dialect) for the log and board reports of :mod:`quaywatch.plans.boards`."""

from quaywatch.plans.liveboard_sql import ENTRIES_CTE

HEADERS_CTE = ENTRIES_CTE + r""",
headers AS (
  SELECT "partition", "offset", published, TRY(decode(m."key")) AS key_text,
         TRY_CAST(regexp_extract(json_extract_string(j, '$.timestamp'), '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT)
           AS poll_epoch,
         json_extract_string(j, '$.stationinfo.id') AS station_id,
         json_extract_string(j, '$.stationinfo.name') AS station_name,
         json_extract_string(j, '$.stationinfo.locationX') AS location_x,
         json_extract_string(j, '$.stationinfo.locationY') AS location_y,
         coalesce(json_type(json_extract(j, '$.arrivals.arrival')) = 'ARRAY', false) AS has_arrival,
         coalesce(json_type(json_extract(j, '$.departures.departure')) = 'ARRAY', false) AS has_departure,
         CASE WHEN json_type(json_extract(j, '$.arrivals.arrival')) = 'ARRAY'
              THEN CAST(json_array_length(json_extract(j, '$.arrivals.arrival')) AS INTEGER) END AS n_arrivals,
         CASE WHEN json_type(json_extract(j, '$.departures.departure')) = 'ARRAY'
              THEN CAST(json_array_length(json_extract(j, '$.departures.departure')) AS INTEGER) END AS n_departures
  FROM docs JOIN board_messages m USING ("partition", "offset")
), timed AS (
  SELECT *, CASE WHEN abs(poll_epoch) <= 253402300799 THEN to_timestamp(poll_epoch) END AS poll_time FROM headers
), header_dirs AS (
  SELECT *, 'arrival' AS direction FROM timed WHERE has_arrival
  UNION ALL
  SELECT *, 'departure' AS direction FROM timed WHERE has_departure
)"""

PARSE_BOARDS_SQL = "WITH " + HEADERS_CTE + r"""
SELECT "partition", "offset", poll_epoch, station_id, station_name, location_x, location_y, n_arrivals, n_departures
FROM headers
"""

DIRECTION_MISMATCH_SQL = "WITH " + HEADERS_CTE + r"""
SELECT "partition", "offset", key_text, payload_direction FROM (
  SELECT *, CASE WHEN has_arrival AND has_departure THEN 'both' WHEN has_arrival THEN 'arrival'
                 WHEN has_departure THEN 'departure' ELSE 'none' END AS payload_direction
  FROM headers)
WHERE key_text IS NULL OR key_text <> payload_direction
"""

DELAY_PARSE_AUDIT_SQL = "WITH " + ENTRIES_CTE + r"""
SELECT delay_text AS raw,
       TRY_CAST(regexp_extract(delay_text, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS parsed,
       count(*) AS entries
FROM entries GROUP BY delay_text
"""

MINUTE = "to_timestamp(floor(epoch(poll_time) / 60) * 60)"

POLL_COVERAGE_HOURLY_SQL = "WITH " + HEADERS_CTE + f"""
SELECT station_id, direction, to_timestamp(floor(epoch(poll_time) / 3600) * 3600) AS hour, count(*) AS messages,
       count(DISTINCT {MINUTE}) AS minutes, 60 - count(DISTINCT {MINUTE}) AS missing
FROM header_dirs WHERE station_id IS NOT NULL AND poll_time IS NOT NULL GROUP BY 1, 2, 3
"""

POLL_GAPS_SQL = "WITH " + HEADERS_CTE + f""",
m AS (SELECT DISTINCT station_id, direction, {MINUTE} AS minute
      FROM header_dirs WHERE station_id IS NOT NULL AND poll_time IS NOT NULL),
l AS (SELECT *, lag(minute) OVER (PARTITION BY station_id, direction ORDER BY minute) AS prev FROM m)
SELECT station_id, direction, prev + INTERVAL 1 MINUTE AS gap_start, minute - INTERVAL 1 MINUTE AS gap_end,
       CAST((epoch(minute) - epoch(prev)) / 60 - 1 AS BIGINT) AS missing_minutes
FROM l WHERE prev IS NOT NULL AND epoch(minute) - epoch(prev) > 60
"""

PUBLISH_LAG_SQL = "WITH " + HEADERS_CTE + r"""
SELECT station_id, direction, count(*) AS messages,
       avg((epoch_us(published) - epoch_us(poll_time)) / 1e6) AS avg_lag_s,
       max((epoch_us(published) - epoch_us(poll_time)) / 1e6) AS max_lag_s,
       count(*) FILTER (WHERE (epoch_us(published) - epoch_us(poll_time)) / 1e6 > 60) AS over_60s
FROM header_dirs WHERE station_id IS NOT NULL AND poll_time IS NOT NULL GROUP BY 1, 2
"""

LATE_MESSAGES_SQL = "WITH " + HEADERS_CTE + r"""
SELECT "partition", "offset", poll_time, behind_s FROM (
  SELECT *, CAST(epoch(prior) - epoch(poll_time) AS BIGINT) AS behind_s FROM (
    SELECT *, max(poll_time) OVER (ORDER BY published, "partition", "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM timed WHERE poll_time IS NOT NULL))
WHERE behind_s > 60
"""

DUPLICATE_MESSAGES_SQL = r"""
SELECT "key", "value", count(*) AS copies,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       max("timestamp") AS last_published
FROM board_messages WHERE "value" IS NOT NULL
GROUP BY "key", "value" HAVING count(*) > 1
"""

LATEST_BOARD_SQL = "WITH " + ENTRIES_CTE + r""",
e AS (SELECT * FROM entries WHERE station_id IS NOT NULL AND poll_time IS NOT NULL),
newest AS (
  SELECT station_id, direction, "partition", "offset" FROM (
    SELECT DISTINCT station_id, direction, poll_time, published, "partition", "offset" FROM e) q
  QUALIFY row_number() OVER (PARTITION BY station_id, direction
                             ORDER BY poll_time DESC, published DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT e.station_id, e.direction, e.poll_time, e.pos, e.vehicle, e.platform, e.delay, e.sched_time, e.far_name
FROM e JOIN newest USING (station_id, direction, "partition", "offset")
"""

TRAIN_STATUS_CURRENT_SQL = "WITH " + ENTRIES_CTE + r"""
SELECT vehicle, poll_time, station_id, direction, sched_time, delay, platform FROM entries
WHERE vehicle IS NOT NULL AND poll_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle ORDER BY poll_time DESC, published DESC, "partition" DESC,
                           "offset" DESC, (direction = 'departure') DESC, pos DESC) = 1
"""

PLATFORM_CHANGES_SQL = "WITH " + ENTRIES_CTE + f""",
e AS (SELECT station_id, vehicle, {MINUTE} AS minute, direction, platform FROM entries
      WHERE station_id IS NOT NULL AND vehicle IS NOT NULL AND platform IS NOT NULL AND poll_time IS NOT NULL)
SELECT DISTINCT a.station_id, a.vehicle, a.minute, a.platform AS arrival_platform, d.platform AS departure_platform
FROM e a JOIN e d ON a.station_id = d.station_id AND a.vehicle = d.vehicle AND a.minute = d.minute
WHERE a.direction = 'arrival' AND d.direction = 'departure' AND a.platform <> d.platform
"""

ALERT_TEXTS_SQL = r"""
WITH msgs AS (
  SELECT "partition", "offset", TRY(decode("value")) AS txt FROM board_messages
), docs AS (
  SELECT "partition", "offset", txt::JSON AS j FROM msgs
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
    AND json_type(json_extract(txt::JSON, '$.alerts.alert')) = 'ARRAY'
), alerts AS (
  SELECT "partition", "offset", json_extract_string(j, '$.stationinfo.id') AS station_id,
         CASE WHEN abs(TRY_CAST(regexp_extract(json_extract_string(j, '$.timestamp'), '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT)) <= 253402300799
              THEN to_timestamp(TRY_CAST(regexp_extract(json_extract_string(j, '$.timestamp'), '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT)) END AS poll_time,
         unnest(CAST(json_extract(j, '$.alerts.alert[*]') AS JSON[])) AS a
  FROM docs
)
SELECT station_id, json_extract_string(a, '$.header') AS header, json_extract_string(a, '$.description') AS description,
       min(poll_time) AS first_seen, max(poll_time) AS last_seen, count(DISTINCT ("partition", "offset")) AS boards,
       CAST(length(json_extract_string(a, '$.description')) AS INTEGER) AS length
FROM alerts WHERE json_type(a) <> 'NULL'
GROUP BY 1, 2, 3
"""

SCHEMA_DRIFT_SQL = "WITH " + ENTRIES_CTE + r""",
found AS (
  SELECT "partition", "offset", 'header' AS level, unnest(json_keys(j)) AS field FROM docs
  UNION ALL
  SELECT "partition", "offset", 'header_stationinfo', unnest(json_keys(json_extract(j, '$.stationinfo')))
  FROM docs WHERE json_type(json_extract(j, '$.stationinfo')) = 'OBJECT'
  UNION ALL
  SELECT "partition", "offset", 'entry', unnest(json_keys(e)) FROM raw_entries WHERE json_type(e) = 'OBJECT'
)
SELECT level, field, count(DISTINCT ("partition", "offset")) AS messages
FROM found
WHERE NOT (level = 'header' AND field IN ('timestamp', 'station', 'stationinfo', 'arrivals', 'departures'))
  AND NOT (level = 'header_stationinfo' AND field IN ('locationX', 'locationY', 'id', 'name'))
  AND NOT (level = 'entry' AND field IN ('id', 'delay', 'station', 'stationinfo', 'time', 'vehicle', 'vehicleinfo',
                                         'platform', 'platforminfo', 'canceled', 'left', 'isExtra',
                                         'departureConnection'))
GROUP BY level, field
"""

STATION_DIRECTORY_RECONCILE_SQL = "WITH " + ENTRIES_CTE + r""",
sightings AS (
  SELECT json_extract_string(j, '$.stationinfo.id') AS id, json_extract_string(j, '$.stationinfo.name') AS name,
         TRY_CAST(json_extract_string(j, '$.stationinfo.locationX') AS DOUBLE) AS x,
         TRY_CAST(json_extract_string(j, '$.stationinfo.locationY') AS DOUBLE) AS y
  FROM docs
  UNION ALL
  SELECT far_id, far_name, TRY_CAST(far_x AS DOUBLE), TRY_CAST(far_y AS DOUBLE) FROM entries
)
SELECT s.id AS station_id, count(*) AS sightings, count(DISTINCT s.name) AS names,
       bool_or(d.station_id IS NOT NULL) AS in_directory,
       CASE WHEN bool_or(d.station_id IS NOT NULL) THEN coalesce(bool_or(s.name <> d.name), false) END
         AS name_mismatch,
       CASE WHEN bool_or(d.station_id IS NOT NULL)
            THEN coalesce(bool_or(abs(s.x - d.location_x) > 1e-5 OR abs(s.y - d.location_y) > 1e-5), false) END
         AS coord_mismatch
FROM sightings s LEFT JOIN network_stations d ON s.id = d.station_id
WHERE s.id IS NOT NULL
GROUP BY s.id
"""
