"""Reference SQL (DuckDB dialect) for the fusion pipeline, over the input tables as views.

These statements restate the rules of :mod:`quaywatch.plans.liveboard` with
DuckDB's JSON functions, independently of Spark's JSON reader; tests run both
and compare.  Processing-time columns are emitted as NULL.
"""

ENTRIES_CTE = r"""
msgs AS (
  SELECT "partition", "offset", "timestamp" AS published, TRY(decode("value")) AS txt
  FROM board_messages
), docs AS (
  SELECT "partition", "offset", published, txt::JSON AS j
  FROM msgs
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
), arrays AS (
  SELECT "partition", "offset", published, j, 'arrival' AS direction,
         json_extract(j, '$.arrivals.arrival') AS arr FROM docs
  UNION ALL
  SELECT "partition", "offset", published, j, 'departure' AS direction,
         json_extract(j, '$.departures.departure') AS arr FROM docs
), positions AS (
  SELECT *, unnest(range(CASE WHEN json_type(arr) = 'ARRAY' THEN CAST(json_array_length(arr) AS BIGINT) ELSE 0 END)) AS pos
  FROM arrays
), raw_entries AS (
  SELECT "partition", "offset", published, CAST(pos AS INTEGER) AS pos, direction,
         json_extract_string(j, '$.timestamp') AS poll_text,
         json_extract_string(j, '$.stationinfo.id') AS station_id,
         json_extract_string(j, '$.stationinfo.name') AS station_name,
         json_extract_string(j, '$.stationinfo.locationX') AS station_x,
         json_extract_string(j, '$.stationinfo.locationY') AS station_y,
         json_extract(arr, CAST(pos AS INTEGER)) AS e
  FROM positions
), entries AS (
  SELECT "partition", "offset", published, pos, direction,
         CASE WHEN abs(TRY_CAST(regexp_extract(poll_text, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT)) <= 253402300799
              THEN to_timestamp(TRY_CAST(regexp_extract(poll_text, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT)) END AS poll_time,
         station_id, station_name, station_x, station_y,
         json_extract_string(e, '$.vehicle') AS vehicle,
         json_extract_string(e, '$.platform') AS platform,
         json_extract_string(e, '$.delay') AS delay_text,
         TRY_CAST(regexp_extract(json_extract_string(e, '$.delay'), '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS delay,
         CASE WHEN abs(TRY_CAST(regexp_extract(json_extract_string(e, '$.time'), '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT)) <= 253402300799
              THEN to_timestamp(TRY_CAST(regexp_extract(json_extract_string(e, '$.time'), '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT)) END AS sched_time,
         json_extract_string(e, '$.stationinfo.id') AS far_id,
         json_extract_string(e, '$.stationinfo.name') AS far_name,
         json_extract_string(e, '$.stationinfo.locationX') AS far_x,
         json_extract_string(e, '$.stationinfo.locationY') AS far_y,
         json_extract_string(e, '$.vehicleinfo.type') AS vehicle_type,
         CASE json_extract_string(e, '$.canceled') WHEN '1' THEN true WHEN '0' THEN false END AS canceled,
         CASE json_extract_string(e, '$.isExtra') WHEN '1' THEN true WHEN '0' THEN false END AS is_extra,
         CASE json_extract_string(e, '$.left') WHEN '1' THEN true WHEN '0' THEN false END AS has_left
  FROM raw_entries
)"""

BOARD_ENTRIES_SQL = "WITH " + ENTRIES_CTE + r"""
SELECT "partition", "offset", pos, direction, poll_time, station_id, vehicle, platform, delay, sched_time,
       far_id, far_name, vehicle_type, canceled, is_extra, has_left
FROM entries
"""

FUSED_CTE = ENTRIES_CTE + r""",
arr AS (SELECT *, to_timestamp(floor(epoch(poll_time) / 60) * 60) AS minute FROM entries WHERE direction = 'arrival'),
dep AS (SELECT *, to_timestamp(floor(epoch(poll_time) / 60) * 60) AS minute FROM entries WHERE direction = 'departure'),
fused AS (
  SELECT CAST(NULL AS TIMESTAMPTZ) AS loaded_at,
         coalesce(a.poll_time, d.poll_time) AS "timestamp",
         coalesce(a.station_id, d.station_id) AS id,
         coalesce(a.station_name, d.station_name) AS name,
         TRY_CAST(coalesce(a.station_x, d.station_x) AS FLOAT) AS locationx,
         TRY_CAST(coalesce(a.station_y, d.station_y) AS FLOAT) AS locationy,
         coalesce(a.vehicle, d.vehicle) AS vehicle,
         coalesce(a.platform, d.platform) AS platform,
         a.far_id AS idarr, a.far_name AS namearr,
         TRY_CAST(a.far_x AS FLOAT) AS locationxarr, TRY_CAST(a.far_y AS FLOAT) AS locationyarr,
         a.delay AS delayarr, a.sched_time AS timearr,
         d.far_id AS iddep, d.far_name AS namedep,
         TRY_CAST(d.far_x AS FLOAT) AS locationxdep, TRY_CAST(d.far_y AS FLOAT) AS locationydep,
         d.delay AS delaydep, d.sched_time AS timedep,
         CAST(NULL AS TIMESTAMPTZ) AS loaded_at_df,
         a.poll_time AS polled_at_arr, d.poll_time AS polled_at_dep
  FROM arr a FULL OUTER JOIN dep d
    ON a.station_id = d.station_id AND a.vehicle = d.vehicle AND a.platform = d.platform
   AND a.minute = d.minute
)"""

TABLE_COLUMNS_SQL = """loaded_at, "timestamp", id, name, locationx, locationy, vehicle, platform, idarr, namearr,
       locationxarr, locationyarr, delayarr, timearr, iddep, namedep, locationxdep, locationydep, delaydep,
       timedep, loaded_at_df"""

BOARD_FUSION_SQL = "WITH " + FUSED_CTE + "\nSELECT " + TABLE_COLUMNS_SQL + " FROM fused"

LIVEBOARD_TABLE_SQL = "WITH " + FUSED_CTE + r""",
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY "timestamp", id, vehicle
    ORDER BY (polled_at_arr IS NOT NULL AND polled_at_dep IS NOT NULL) DESC,
             polled_at_dep DESC NULLS LAST, polled_at_arr DESC NULLS LAST,
             name ASC NULLS LAST, locationx ASC NULLS LAST, locationy ASC NULLS LAST, platform ASC NULLS LAST,
             idarr ASC NULLS LAST, namearr ASC NULLS LAST, locationxarr ASC NULLS LAST,
             locationyarr ASC NULLS LAST, delayarr ASC NULLS LAST, timearr ASC NULLS LAST,
             iddep ASC NULLS LAST, namedep ASC NULLS LAST, locationxdep ASC NULLS LAST,
             locationydep ASC NULLS LAST, delaydep ASC NULLS LAST, timedep ASC NULLS LAST) AS rn
  FROM fused
  WHERE "timestamp" IS NOT NULL AND id IS NOT NULL AND vehicle IS NOT NULL
)
SELECT """ + TABLE_COLUMNS_SQL + " FROM ranked WHERE rn = 1"

REJECTED_ROWS_SQL = "WITH " + FUSED_CTE + r"""
SELECT CASE WHEN "timestamp" IS NULL THEN 'null_timestamp' WHEN id IS NULL THEN 'null_id'
            ELSE 'null_vehicle' END AS reason,
       "timestamp", id, vehicle, platform, delayarr, delaydep, timearr, timedep
FROM fused
WHERE "timestamp" IS NULL OR id IS NULL OR vehicle IS NULL
"""

KEY_COLLISIONS_SQL = "WITH " + FUSED_CTE + r"""
SELECT "timestamp", id, vehicle, count(*) AS candidates, count(DISTINCT platform) AS platforms,
       count(*) FILTER (WHERE polled_at_arr IS NOT NULL AND polled_at_dep IS NOT NULL) AS matched
FROM fused
WHERE "timestamp" IS NOT NULL AND id IS NOT NULL AND vehicle IS NOT NULL
GROUP BY "timestamp", id, vehicle
HAVING count(*) > 1
"""

MINUTE_JOIN_SQL = "WITH " + ENTRIES_CTE + r""",
arr AS (SELECT *, to_timestamp(floor(epoch(poll_time) / 60) * 60) AS minute FROM entries WHERE direction = 'arrival'),
dep AS (SELECT *, to_timestamp(floor(epoch(poll_time) / 60) * 60) AS minute FROM entries WHERE direction = 'departure')
SELECT CASE WHEN a."partition" IS NOT NULL AND d."partition" IS NOT NULL THEN 'matched'
            WHEN a."partition" IS NOT NULL THEN 'arrival_only' ELSE 'departure_only' END AS kind,
       a."partition" AS arr_partition, a."offset" AS arr_offset, a.pos AS arr_pos,
       d."partition" AS dep_partition, d."offset" AS dep_offset, d.pos AS dep_pos
FROM arr a FULL OUTER JOIN dep d
  ON a.station_id = d.station_id AND a.vehicle = d.vehicle AND a.platform = d.platform AND a.minute = d.minute
"""

CORRUPT_RECORDS_SQL = r"""
SELECT "partition", "offset", "timestamp" AS published,
       CASE WHEN "value" IS NULL THEN 'null_value'
            WHEN NOT json_valid(TRY(decode("value"))) OR TRY(decode("value")) IS NULL THEN 'not_json'
            ELSE 'not_object' END AS reason,
       TRY(decode("value")) AS raw
FROM board_messages
WHERE "value" IS NULL OR TRY(decode("value")) IS NULL OR NOT json_valid(TRY(decode("value")))
   OR json_type(TRY(decode("value"))::JSON) <> 'OBJECT'
"""
