"""Reports over the raw log: headers, entries, polling health and publishing.

Queries here read ``board_messages`` only and never resolve table keys.
Lookups of "the latest board" aggregate the newest message per group first
and join back, instead of ranking all entries of a station in one window, so
a busy hub station does not become one oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywatch.functions.casts import epoch_to_timestamp, lenient_double, lenient_int
from quaywatch.functions.schemas import (CORRUPT_FIELD, ENTRY_FIELDS, HEADER_FIELDS,
                                         STATIONINFO, STATIONINFO_FIELDS)
from quaywatch.functions.time import seconds_between, utc_date, utc_hour, utc_minute, whole_seconds_between
from quaywatch.operators.boards import header_directions, parse_documents
from quaywatch.plans.entries import read_entries, read_headers
from quaywatch.session import materialize
from quaywatch.sources.tables import read_log, read_table

MESSAGE_ORDER = ("poll_time", "published", "partition", "offset")


def _entries(spark, folder):
    return read_entries(spark, folder)


def _headers(spark, folder):
    return read_headers(spark, folder)


def delay_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw delay text, the delay it reads as, and how many entries carry it."""
    e = _entries(spark, folder)
    return (e.groupBy(F.col("delay_text").alias("raw")).agg(F.count(F.lit(1)).alias("entries"))
            .select("raw", lenient_int("raw").alias("parsed"), "entries"))


def direction_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose key disagrees with the train arrays found in the payload."""
    h = _headers(spark, folder)
    payload = (F.when(F.col("has_arrival") & F.col("has_departure"), F.lit("both"))
               .when(F.col("has_arrival"), F.lit("arrival"))
               .when(F.col("has_departure"), F.lit("departure"))
               .otherwise(F.lit("none")))
    return (h.select("partition", "offset", "key_text", payload.alias("payload_direction"))
            .where(F.col("key_text").isNull() | (F.col("key_text") != F.col("payload_direction"))))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Keys present in documents that the declared board schema does not read, per object level."""
    raw_objects = T.StructType([
        T.StructField("stationinfo", T.StringType()),
        T.StructField("arrivals", T.StructType([T.StructField("arrival", T.ArrayType(T.StringType()))])),
        T.StructField("departures", T.StructType([T.StructField("departure", T.ArrayType(T.StringType()))])),
        T.StructField(CORRUPT_FIELD, T.StringType()),
    ])
    p = parse_documents(read_log(spark, folder), raw_objects, keep=("partition", "offset"))
    p = p.where(F.col("doc").isNotNull())

    def level(name: str, keys: Column) -> Column:
        return F.transform(F.coalesce(keys, F.array().cast("array<string>")),
                           lambda k: F.struct(F.lit(name).alias("level"), k.alias("field")))

    entries = F.concat(F.coalesce(F.col("doc.arrivals.arrival"), F.array().cast("array<string>")),
                       F.coalesce(F.col("doc.departures.departure"), F.array().cast("array<string>")))
    entry_keys = F.flatten(F.transform(entries, lambda e: F.coalesce(
        F.json_object_keys(e), F.array().cast("array<string>"))))
    found = F.concat(level("header", F.json_object_keys("_text")),
                     level("header_stationinfo", F.json_object_keys(F.col("doc.stationinfo"))),
                     level("entry", entry_keys))
    declared = {"header": HEADER_FIELDS, "header_stationinfo": STATIONINFO_FIELDS, "entry": ENTRY_FIELDS}
    known = F.lit(False)
    for lvl, names in declared.items():
        known = known | ((F.col("f.level") == lvl) & F.col("f.field").isin(list(names)))
    per_msg = (p.select("partition", "offset", F.explode(F.array_distinct(found)).alias("f"))
               .where(~known))
    return (per_msg.groupBy(F.col("f.level").alias("level"), F.col("f.field").alias("field"))
            .agg(F.count(F.lit(1)).alias("messages")))


def poll_coverage_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Boards received per station, direction and UTC hour against one per minute."""
    h = header_directions(_headers(spark, folder)).where(
        F.col("station_id").isNotNull() & F.col("poll_time").isNotNull())
    g = (h.groupBy("station_id", "direction", utc_hour("poll_time").alias("hour"))
         .agg(F.count(F.lit(1)).alias("messages"),
              F.count_distinct(utc_minute("poll_time")).alias("minutes")))
    return g.withColumn("missing", F.lit(60) - F.col("minutes"))


def poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive minutes without a board, per station and direction."""
    h = header_directions(_headers(spark, folder)).where(
        F.col("station_id").isNotNull() & F.col("poll_time").isNotNull())
    minutes = h.select("station_id", "direction", utc_minute("poll_time").alias("minute")).distinct()
    w = Window.partitionBy("station_id", "direction").orderBy("minute")
    m = minutes.withColumn("prev", F.lag("minute").over(w))
    gap = whole_seconds_between(F.col("minute"), F.col("prev"))
    return (m.where(gap > 60)
            .select("station_id", "direction",
                    (F.col("prev") + F.expr("INTERVAL 1 MINUTE")).alias("gap_start"),
                    (F.col("minute") - F.expr("INTERVAL 1 MINUTE")).alias("gap_end"),
                    (gap / 60 - 1).cast("bigint").alias("missing_minutes")))


def publish_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from poll to publication per station and direction."""
    h = header_directions(_headers(spark, folder)).where(
        F.col("station_id").isNotNull() & F.col("poll_time").isNotNull())
    lag = seconds_between("published", "poll_time")
    return (h.withColumn("lag_s", lag).groupBy("station_id", "direction")
            .agg(F.count(F.lit(1)).alias("messages"), F.avg("lag_s").alias("avg_lag_s"),
                 F.max("lag_s").alias("max_lag_s"), F.count_if(F.col("lag_s") > 60).alias("over_60s")))


def late_messages(spark: SparkSession, folder: str, allowed_s: int = 60, slice_s: int = 60) -> DataFrame:
    """Messages whose poll time trails the largest earlier-published poll time by more than ``allowed_s``.

    The running maximum over the whole log is computed without a global
    window: the log is cut into publish-time slices, a running maximum is
    taken inside each slice, and the maxima of all earlier slices (one row per
    slice) are folded in through a small join.
    """
    h = materialize(_headers(spark, folder).where(F.col("poll_time").isNotNull())
                    .select("partition", "offset", "published", "poll_time"))
    h = h.withColumn("slice", F.floor(F.unix_micros("published") / F.lit(slice_s * 1_000_000)))
    inner = Window.partitionBy("slice").orderBy("published", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, -1)
    h = h.withColumn("max_in_slice", F.max("poll_time").over(inner))
    per_slice = h.groupBy("slice").agg(F.max("poll_time").alias("slice_max"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_slice.select("slice", F.max("slice_max").over(earlier).alias("max_before_slice"))
    j = h.join(prefix, "slice")
    prior = F.greatest(F.col("max_in_slice"), F.col("max_before_slice"))
    behind = whole_seconds_between(prior, F.col("poll_time"))
    return (j.withColumn("behind_s", behind).where(F.col("behind_s") > allowed_s)
            .select("partition", "offset", "poll_time", "behind_s"))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """(key, value) pairs published more than once.

    Duplicates are found on a 256-bit digest of the value, so only digests are
    shuffled; the bytes of the (few) duplicated messages are fetched back by
    their log position afterwards.
    """
    log = read_log(spark, folder).where(F.col("value").isNotNull())
    digest = log.select("key", F.sha2("value", 256).alias("digest"), F.length("value").alias("n"),
                        "timestamp", "partition", "offset")
    first = F.min_by(F.struct("partition", "offset"), F.struct("timestamp", "partition", "offset"))
    dups = (digest.groupBy("key", "digest", "n")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("first"),
                 F.max("timestamp").alias("last_published"))
            .where(F.col("copies") > 1)
            .select("copies", F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset"), "last_published"))
    bytes_ = log.select("key", "value", F.col("partition").alias("first_partition"),
                        F.col("offset").alias("first_offset"))
    return (bytes_.join(dups, ["first_partition", "first_offset"])
            .select("key", "value", "copies", "first_partition", "first_offset", "last_published"))


def latest_entries(entries: DataFrame, group: tuple[str, ...], at: Column | None = None) -> DataFrame:
    """Entries of the newest message per ``group`` (optionally among polls at or before ``at``)."""
    e = entries.where(F.col("station_id").isNotNull() & F.col("poll_time").isNotNull())
    if at is not None:
        e = e.where(F.col("poll_time") <= at)
    shown = ("pos", "vehicle", "platform", "delay", "sched_time", "far_name")
    e = materialize(e.select(*dict.fromkeys((*group, *MESSAGE_ORDER, *shown))))
    newest = (e.groupBy(*group).agg(F.max(F.struct(*MESSAGE_ORDER)).alias("m"))
              .select(*group, *[F.col("m." + c).alias(c) for c in MESSAGE_ORDER]))
    return e.join(newest, [*group, *MESSAGE_ORDER], "left_semi")


def latest_board(spark: SparkSession, folder: str) -> DataFrame:
    """Trains shown in each station's most recent board per direction."""
    e = latest_entries(_entries(spark, folder), ("station_id", "direction"))
    return e.select("station_id", "direction", "poll_time", "pos", "vehicle", "platform", "delay",
                    "sched_time", "far_name")


def board_as_of(spark: SparkSession, folder: str, at=None) -> DataFrame:
    """Every station's boards as shown at ``at`` (a timestamp; default now)."""
    at_col = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    e = latest_entries(_entries(spark, folder), ("station_id", "direction"), at_col)
    return e.select("station_id", "direction", "poll_time", "pos", "vehicle", "platform", "delay",
                    "sched_time")


def train_status_current(spark: SparkSession, folder: str) -> DataFrame:
    """Latest sighting of every vehicle anywhere on the network."""
    e = _entries(spark, folder).where(F.col("vehicle").isNotNull() & F.col("poll_time").isNotNull())
    order = F.struct("poll_time", "published", "partition", "offset",
                     (F.col("direction") == "departure").alias("dep_first"), "pos")
    latest = F.max_by(F.struct("poll_time", "station_id", "direction", "sched_time", "delay", "platform"),
                      order)
    g = e.groupBy("vehicle").agg(latest.alias("s"))
    return g.select("vehicle", "s.poll_time", "s.station_id", "s.direction", "s.sched_time", "s.delay",
                    "s.platform")


def platform_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Trains shown on different platforms on the arrival and departure boards of one poll minute."""
    e = _entries(spark, folder).where(
        F.col("station_id").isNotNull() & F.col("vehicle").isNotNull()
        & F.col("platform").isNotNull() & F.col("poll_time").isNotNull())
    e = materialize(e.select("station_id", "vehicle", utc_minute("poll_time").alias("minute"), "direction",
                             "platform").distinct())
    a = (e.where(F.col("direction") == "arrival").drop("direction")
         .withColumnRenamed("platform", "arrival_platform").distinct())
    d = (e.where(F.col("direction") == "departure").drop("direction")
         .withColumnRenamed("platform", "departure_platform").distinct())
    return (a.join(d, ["station_id", "vehicle", "minute"])
            .where(F.col("arrival_platform") != F.col("departure_platform")))


def approx_distinct_vehicles(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles (HyperLogLog++) and exact entries per station and UTC day."""
    e = _entries(spark, folder).where(
        F.col("station_id").isNotNull() & F.col("vehicle").isNotNull() & F.col("poll_time").isNotNull())
    return (e.groupBy("station_id", utc_date("poll_time").alias("day"))
            .agg(F.approx_count_distinct("vehicle", rsd).alias("vehicles"),
                 F.count(F.lit(1)).alias("entries")))


ALERT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("stationinfo", STATIONINFO),
    T.StructField("alerts", T.StructType([T.StructField("alert", T.ArrayType(T.StructType([
        T.StructField("header", T.StringType()),
        T.StructField("description", T.StringType()),
    ])))])),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])


def alert_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct service alert per station with its sighting window and board count."""
    p = parse_documents(read_log(spark, folder), ALERT_SCHEMA, keep=("partition", "offset"))
    a = (p.where(F.col("doc.alerts.alert").isNotNull())
         .select("partition", "offset", F.col("doc.stationinfo.id").alias("station_id"),
                 epoch_to_timestamp(F.col("doc.timestamp")).alias("poll_time"),
                 F.explode_outer("doc.alerts.alert").alias("a"))
         .where(F.col("a").isNotNull())
         .select("partition", "offset", "station_id", "poll_time",
                 F.col("a.header").alias("header"), F.col("a.description").alias("description")))
    return (a.groupBy("station_id", "header", "description")
            .agg(F.min("poll_time").alias("first_seen"), F.max("poll_time").alias("last_seen"),
                 F.count_distinct("partition", "offset").alias("boards"))
            .withColumn("length", F.char_length("description")))


def station_directory_reconcile(spark: SparkSession, folder: str, tolerance: float = 1e-5) -> DataFrame:
    """Stations seen on boards against the station directory: unknown ids and disagreeing names or places."""
    p = parse_documents(read_log(spark, folder), keep=("partition", "offset")).where(F.col("doc").isNotNull())
    infos = F.concat(
        F.array(F.col("doc.stationinfo")),
        F.coalesce(F.transform("doc.arrivals.arrival", lambda e: e["stationinfo"]),
                   F.array().cast(T.ArrayType(STATIONINFO))),
        F.coalesce(F.transform("doc.departures.departure", lambda e: e["stationinfo"]),
                   F.array().cast(T.ArrayType(STATIONINFO))))
    s = (p.select(F.explode(infos).alias("si")).where(F.col("si.id").isNotNull())
         .select(F.col("si.id").alias("station_id"), F.col("si.name").alias("name"),
                 lenient_double(F.col("si.locationX")).alias("x"),
                 lenient_double(F.col("si.locationY")).alias("y")))
    # Collapse repeated sightings before comparing with the directory.
    distinct = s.groupBy("station_id", "name", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    directory = read_table(spark, folder, "network_stations").select(
        "station_id", F.col("name").alias("dir_name"), F.col("location_x").alias("dir_x"),
        F.col("location_y").alias("dir_y"), F.lit(True).alias("known"))
    j = distinct.join(directory, "station_id", "left")

    def off(a, b):
        return F.abs(F.col(a) - F.col(b)) > tolerance

    g = j.groupBy("station_id").agg(
        F.sum("n").alias("sightings"),
        F.count_distinct("name").alias("names"),
        F.bool_or(F.coalesce(F.col("known"), F.lit(False))).alias("in_directory"),
        F.bool_or(F.col("name") != F.col("dir_name")).alias("_name_off"),
        F.bool_or(off("x", "dir_x") | off("y", "dir_y")).alias("_coord_off"))
    known = F.col("in_directory")
    return g.select("station_id", F.col("sightings").cast("bigint").alias("sightings"), "names",
                    "in_directory",
                    F.when(known, F.coalesce(F.col("_name_off"), F.lit(False))).alias("name_mismatch"),
                    F.when(known, F.coalesce(F.col("_coord_off"), F.lit(False))).alias("coord_mismatch"))


def poll_pair_timing(spark: SparkSession, folder: str, window_s: int = 60) -> DataFrame:
    """How far apart a station's two boards are polled and how often a pair splits over a minute.

    Nearest-partner search is a banded join: departures are keyed by poll
    minute, and each arrival probes its own minute and the two neighbours.
    """
    h = materialize(_headers(spark, folder).where(
        F.col("station_id").isNotNull() & F.col("poll_time").isNotNull()
        & (F.col("has_arrival") != F.col("has_departure")))
        .select("partition", "offset", "station_id", "poll_time", "has_arrival", "has_departure"))
    minute = F.floor(F.unix_seconds("poll_time") / F.lit(window_s))
    arr = h.where("has_arrival").select("station_id", "partition", "offset", F.col("poll_time").alias("a_time"),
                                        F.explode(F.sequence(minute - 1, minute + 1)).alias("bucket"))
    dep = h.where("has_departure").select("station_id", F.col("poll_time").alias("d_time"),
                                          F.floor(F.unix_seconds("poll_time") / F.lit(window_s)).alias("bucket"))
    gap = whole_seconds_between("d_time", "a_time")
    pairs = (arr.join(dep, ["station_id", "bucket"]).where(F.abs(gap) <= window_s)
             .groupBy("station_id", "partition", "offset", "a_time")
             .agg(F.min_by("d_time", F.struct(F.abs(gap), F.col("d_time"))).alias("d_time")))
    all_arr = h.where("has_arrival").select("station_id", "partition", "offset")
    j = all_arr.join(pairs, ["station_id", "partition", "offset"], "left")
    paired = F.col("d_time").isNotNull()
    split = paired & (utc_minute("a_time") != utc_minute("d_time"))
    return j.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_if(paired).alias("paired"),
        F.avg(F.abs(whole_seconds_between("d_time", "a_time"))).alias("avg_gap_s"),
        F.count_if(split).alias("split"))


def sampled_messages(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Stratified Bernoulli sample of log messages per station for manual audit.

    Each message is kept independently with probability ``fraction``; the draw
    is a hash of its log position and ``seed``, so the sample is the same on
    recomputation and independent of partitioning.
    """
    probe = T.StructType([T.StructField("stationinfo", T.StructType([T.StructField("id", T.StringType())])),
                          T.StructField(CORRUPT_FIELD, T.StringType())])
    p = parse_documents(read_log(spark, folder), probe,
                        keep=("partition", "offset", "key", "value", "timestamp"))
    stratum = F.when(F.col("doc").isNotNull(), F.col("doc.stationinfo.id")).otherwise(F.lit("unparsed"))
    u = (F.pmod(F.xxhash64("partition", "offset", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    return (p.where(u < fraction)
            .select(stratum.alias("stratum"), "partition", "offset", "key", "value", "timestamp"))


def heavy_hitter_vehicles(spark: SparkSession, folder: str, support: float = 0.001) -> DataFrame:
    """Vehicles holding at least ``support`` of all board entries, with exact counts.

    Counting is a partial (map-side combined) hash aggregation, so memory per
    task is bounded and spills; the threshold uses the total as a scalar
    subquery, not a join.
    """
    e = _entries(spark, folder).where(F.col("vehicle").isNotNull()).select("vehicle")
    counts = materialize(e.groupBy("vehicle").agg(F.count(F.lit(1)).alias("count")))
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") >= total * F.lit(support))
