"""Declared schemas: the message log, the board document and the liveboard table.

Nothing is inferred.  Every leaf of a board document is read as text and
converted by :mod:`quaywatch.functions.casts`; JSON keys match case-sensitively,
so a lower-case ``locationx`` in a station header is simply not read.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Layout of a log record as a Kafka source delivers it.
LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", S),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

DIRECTIONS = ("arrival", "departure")

# Field names a board document declares (exact case), per object level.
HEADER_FIELDS = ("timestamp", "station", "stationinfo", "arrivals", "departures")
STATIONINFO_FIELDS = ("locationX", "locationY", "id", "name")
ENTRY_FIELDS = ("id", "delay", "station", "stationinfo", "time", "vehicle", "vehicleinfo",
                "platform", "platforminfo", "canceled", "left", "isExtra", "departureConnection")
VEHICLEINFO_FIELDS = ("name", "shortname", "number", "type", "locationx", "locationy", "@id")
PLATFORMINFO_FIELDS = ("name", "normal")

CORRUPT_FIELD = "_corrupt_record"


def _strings(names):
    return T.StructType([T.StructField(n, S) for n in names])


STATIONINFO = _strings(STATIONINFO_FIELDS)

ENTRY = T.StructType([
    T.StructField("id", S),
    T.StructField("delay", S),
    T.StructField("station", S),
    T.StructField("stationinfo", STATIONINFO),
    T.StructField("time", S),
    T.StructField("vehicle", S),
    T.StructField("vehicleinfo", _strings(VEHICLEINFO_FIELDS)),
    T.StructField("platform", S),
    T.StructField("platforminfo", _strings(PLATFORMINFO_FIELDS)),
    T.StructField("canceled", S),
    T.StructField("left", S),
    T.StructField("isExtra", S),
    T.StructField("departureConnection", S),
])


def board_schema(directions=DIRECTIONS, entry: T.StructType = ENTRY,
                 corrupt: bool = True) -> T.StructType:
    """Schema of one board document holding the train arrays of ``directions``.

    One schema holds both arrays so a document is parsed once whatever its
    direction; the direction of a row comes from the array it sits in.
    """
    fields = [
        T.StructField("timestamp", S),
        T.StructField("station", S),
        T.StructField("stationinfo", STATIONINFO),
    ]
    for d in directions:
        fields.append(T.StructField(d + "s", T.StructType([T.StructField(d, T.ArrayType(entry))])))
    if corrupt:
        fields.append(T.StructField(CORRUPT_FIELD, S))
    return T.StructType(fields)


BOARD_SCHEMA = board_schema()

# Header-only view: train elements are read with a single field, which is
# enough to count them and far cheaper than typing (or re-rendering) every entry.
_COUNTED = T.ArrayType(T.StructType([T.StructField("vehicle", S)]))
HEADER_SCHEMA = T.StructType([
    T.StructField("timestamp", S),
    T.StructField("stationinfo", STATIONINFO),
    T.StructField("arrivals", T.StructType([T.StructField("arrival", _COUNTED)])),
    T.StructField("departures", T.StructType([T.StructField("departure", _COUNTED)])),
    T.StructField(CORRUPT_FIELD, S),
])


def pruned(struct: T.StructType, keep: dict) -> T.StructType:
    """The fields of ``struct`` named in ``keep`` (nested dicts prune nested structs)."""
    fields = []
    for f in struct.fields:
        if f.name in keep:
            sub = keep[f.name]
            dtype = pruned(f.dataType, sub) if isinstance(sub, dict) else f.dataType
            fields.append(T.StructField(f.name, dtype, f.nullable))
    return T.StructType(fields)


# The entry fields the typed rows use; parsing reads only these.
ENTRY_READ = pruned(ENTRY, {"delay": True, "stationinfo": True, "time": True, "vehicle": True,
                            "vehicleinfo": {"type": True}, "platform": True, "canceled": True,
                            "left": True, "isExtra": True})
BOARD_READ_SCHEMA = board_schema(entry=ENTRY_READ)

# The stored liveboard table, in table order.  Key: (timestamp, id, vehicle).
TABLE_SCHEMA = T.StructType([
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("id", S),
    T.StructField("name", S),
    T.StructField("locationx", T.FloatType()),
    T.StructField("locationy", T.FloatType()),
    T.StructField("vehicle", S),
    T.StructField("platform", S),
    T.StructField("idarr", S),
    T.StructField("namearr", S),
    T.StructField("locationxarr", T.FloatType()),
    T.StructField("locationyarr", T.FloatType()),
    T.StructField("delayarr", T.IntegerType()),
    T.StructField("timearr", T.TimestampType()),
    T.StructField("iddep", S),
    T.StructField("namedep", S),
    T.StructField("locationxdep", T.FloatType()),
    T.StructField("locationydep", T.FloatType()),
    T.StructField("delaydep", T.IntegerType()),
    T.StructField("timedep", T.TimestampType()),
    T.StructField("loaded_at_df", T.TimestampType()),
])
TABLE_COLUMNS = tuple(f.name for f in TABLE_SCHEMA.fields)
TABLE_KEY = ("timestamp", "id", "vehicle")
PROCESSING_COLUMNS = ("loaded_at", "loaded_at_df")
# Columns whose values come from the boards (everything but processing times).
FIXED_COLUMNS = tuple(c for c in TABLE_COLUMNS if c not in PROCESSING_COLUMNS)

# The append-only landing written by a streaming sink: table columns plus the
# poll time of each side and the sink batch that wrote the row.
LANDING_SCHEMA = T.StructType(TABLE_SCHEMA.fields + [
    T.StructField("polled_at_arr", T.TimestampType()),
    T.StructField("polled_at_dep", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])
LANDING_COLUMNS = tuple(f.name for f in LANDING_SCHEMA.fields)

POLL_RESPONSES_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("station_id", S),
    T.StructField("direction", S),
    T.StructField("endpoint", S),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("body", S),
    T.StructField("error", S),
])

POLL_STATIONS_SCHEMA = T.StructType([
    T.StructField("list_version", T.LongType()),
    T.StructField("effective_from", T.TimestampType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("station_id", S),
])

NETWORK_STATIONS_SCHEMA = T.StructType([
    T.StructField("station_id", S),
    T.StructField("name", S),
    T.StructField("standard_name", S),
    T.StructField("location_x", T.DoubleType()),
    T.StructField("location_y", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "board_messages": LOG_SCHEMA,
    "liveboard_rows": LANDING_SCHEMA,
    "poll_responses": POLL_RESPONSES_SCHEMA,
    "poll_stations": POLL_STATIONS_SCHEMA,
    "network_stations": NETWORK_STATIONS_SCHEMA,
}
