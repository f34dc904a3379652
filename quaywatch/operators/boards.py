"""Board documents: decoding, parsing, quarantine and flattening.

A log value is decoded as UTF-8 and parsed once with the declared board
schema.  Only JSON objects count as documents; everything else is a corrupt
record.  The direction of a train row comes from the array it sits in, never
from the message key, so a document holding both arrays feeds both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywatch.functions.casts import epoch_to_timestamp, flag, lenient_bigint, lenient_int, utf8_text
from quaywatch.functions.schemas import (BOARD_READ_SCHEMA, BOARD_SCHEMA, CORRUPT_FIELD, DIRECTIONS, ENTRY_READ,
                                         HEADER_SCHEMA)

JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE"}

NULL_VALUE, NOT_JSON, NOT_OBJECT = "null_value", "not_json", "not_object"


def decode_log(log: DataFrame) -> DataFrame:
    """Log records with key and value decoded to text."""
    return log.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("published"),
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
    )


def parse_documents(log: DataFrame, schema: T.StructType = BOARD_SCHEMA,
                    keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Parse each log value with ``schema``.

    Adds ``doc`` (the parsed document, null unless the value is a JSON object)
    and ``problem`` ('null_value', 'not_json', 'not_object' or null for a
    usable document).  The value must be valid UTF-8 and hold one JSON object
    and nothing else; an object whose fields have other types is still a document.
    """
    parsed = log.select(
        *keep,
        F.col("value").isNull().alias("_null_value"),
        F.is_valid_utf8(F.col("value").cast("string")).alias("_valid"),
        utf8_text("value").alias("_text"),
    ).select("*", F.when(F.col("_valid") & _single_object("_text"), F.col("_text")).alias("_object")).select(
        "*", F.from_json("_object", schema, JSON_OPTIONS).alias("_raw"),
    )
    problem = (F.when(F.col("_null_value"), F.lit(NULL_VALUE))
               .when(F.col("_object").isNotNull(), F.lit(None).cast("string"))
               .when(F.col("_valid") & F.json_object_keys("_text").isNull() & F.try_parse_json("_text").isNotNull(),
                     F.lit(NOT_OBJECT))
               .otherwise(F.lit(NOT_JSON)))
    return parsed.select(*keep, "_text", F.col("_raw").alias("doc"), problem.alias("problem"))


def _single_object(text: str) -> Column:
    """Whether a text is one JSON object and nothing else.

    The JSON reader ignores what follows a value.  As the first element of a list
    of two, the text can have nothing after it.
    """
    pair = F.from_json(F.concat(F.lit("["), F.col(text), F.lit(",{}]")), "array<struct<_: string>>")
    return F.coalesce((F.size(pair) == 2) & F.get(pair, F.lit(0)).isNotNull(), F.lit(False))


def corrupt_records(log: DataFrame) -> DataFrame:
    """Log records whose value is not a usable board document, with the reason."""
    # Only the corrupt-record column is needed to find them.
    probe = T.StructType([T.StructField(CORRUPT_FIELD, T.StringType())])
    parsed = parse_documents(log, probe, keep=("partition", "offset", "timestamp"))
    return (parsed.where(F.col("problem").isNotNull())
            .select("partition", "offset", F.col("timestamp").alias("published"),
                    F.col("problem").alias("reason"), F.col("_text").alias("raw")))


def _array_count(arr: Column) -> Column:
    return F.when(arr.isNotNull(), F.size(arr))


def board_headers(log: DataFrame) -> DataFrame:
    """One row per log message that is a JSON object: header fields and train counts.

    ``has_arrival`` / ``has_departure`` say whether the document holds that
    train array (an array, possibly empty).
    """
    parsed = parse_documents(log, HEADER_SCHEMA, keep=("partition", "offset", "timestamp", "key"))
    doc = F.col("doc")
    arr, dep = doc["arrivals"]["arrival"], doc["departures"]["departure"]
    return (parsed.where(doc.isNotNull())
            .select(
                "partition", "offset",
                F.col("timestamp").alias("published"),
                utf8_text("key").alias("key_text"),
                lenient_bigint(doc["timestamp"]).alias("poll_epoch"),
                epoch_to_timestamp(doc["timestamp"]).alias("poll_time"),
                doc["stationinfo"]["id"].alias("station_id"),
                doc["stationinfo"]["name"].alias("station_name"),
                doc["stationinfo"]["locationX"].alias("location_x"),
                doc["stationinfo"]["locationY"].alias("location_y"),
                _array_count(arr).alias("n_arrivals"),
                _array_count(dep).alias("n_departures"),
                arr.isNotNull().alias("has_arrival"),
                dep.isNotNull().alias("has_departure"),
            ))


def header_directions(headers: DataFrame) -> DataFrame:
    """Headers repeated once per train array the document holds, with ``direction``."""
    dirs = F.array_compact(F.array(
        F.when(F.col("has_arrival"), F.lit("arrival")),
        F.when(F.col("has_departure"), F.lit("departure")),
    ))
    return headers.select("*", F.explode(dirs).alias("direction"))


_TAGGED = T.ArrayType(T.StructType([
    T.StructField("direction", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("e", ENTRY_READ),
]))


def _tagged_trains(doc: Column) -> Column:
    """Both train arrays of a document as one array of (direction, pos, entry)."""
    def tag(direction):
        return lambda e, i: F.struct(F.lit(direction).alias("direction"), i.alias("pos"), e.alias("e"))

    parts = [F.coalesce(F.transform(doc[d + "s"][d], tag(d)), F.array().cast(_TAGGED))
             for d in DIRECTIONS]
    return F.concat(*parts)


def train_lists(parsed: DataFrame) -> DataFrame:
    """One row per parsed document: its header fields and ``trains``, all its train entries."""
    doc = F.col("doc")
    header = doc["stationinfo"]
    return parsed.select(
        "partition", "offset", F.col("timestamp").alias("published"),
        doc["timestamp"].alias("poll_text"),
        header["id"].alias("station_id"),
        header["name"].alias("station_name"),
        header["locationX"].alias("station_x"),
        header["locationY"].alias("station_y"),
        _tagged_trains(doc).alias("trains"),
    )


def entries_from_lists(lists: DataFrame, direction: str | None = None) -> DataFrame:
    """One typed row per train entry (null elements included), of one ``direction`` or of both.

    ``explode_outer`` plus a null filter keeps the optimizer from inferring a
    non-empty-array predicate that would re-run the JSON parse below the
    generator.
    """
    trains = F.filter("trains", lambda t: t["direction"] == direction) if direction else F.col("trains")
    exploded = (lists.select(*[c for c in lists.columns if c != "trains"], F.explode_outer(trains).alias("t"))
                .where(F.col("t").isNotNull()))
    e = F.col("t")["e"]
    return exploded.select(
        "partition", "offset", "published",
        F.col("t")["pos"].alias("pos"),
        F.col("t")["direction"].alias("direction"),
        epoch_to_timestamp("poll_text").alias("poll_time"),
        "station_id", "station_name", "station_x", "station_y",
        e["vehicle"].alias("vehicle"),
        e["platform"].alias("platform"),
        e["delay"].alias("delay_text"),
        lenient_int(e["delay"]).alias("delay"),
        epoch_to_timestamp(e["time"]).alias("sched_time"),
        e["stationinfo"]["id"].alias("far_id"),
        e["stationinfo"]["name"].alias("far_name"),
        e["stationinfo"]["locationX"].alias("far_x"),
        e["stationinfo"]["locationY"].alias("far_y"),
        e["vehicleinfo"]["type"].alias("vehicle_type"),
        flag(e["canceled"]).alias("canceled"),
        flag(e["isExtra"]).alias("is_extra"),
        flag(e["left"]).alias("has_left"),
    )


def entries_from_documents(parsed: DataFrame) -> DataFrame:
    """One typed row per train entry (null elements included) of parsed documents."""
    return entries_from_lists(train_lists(parsed))


def board_entries(log: DataFrame) -> DataFrame:
    """The log flattened to one typed row per train per board snapshot.

    Documents are parsed with the declared board schema pruned to the entry
    fields the rows carry.
    """
    return entries_from_documents(parse_documents(log, BOARD_READ_SCHEMA))


ENTRY_COLUMNS = ("partition", "offset", "pos", "direction", "poll_time", "station_id", "vehicle",
                 "platform", "delay", "sched_time", "far_id", "far_name", "vehicle_type",
                 "canceled", "is_extra", "has_left")
