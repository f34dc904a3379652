"""Alignment of arrival and departure boards: the minute join and the side merge.

Arrival and departure rows of the same station, vehicle and platform polled in
the same UTC minute describe one train at one poll; a full outer join pairs
them, and unmatched rows stay one-sided.  m arrival and n departure rows of
one key give m*n rows.

Physical plan: the entries are parsed once and written once as a table
bucketed on the join key, in a run folder under the session's checkpoint
folder.  Both join sides are filtered scans of that table; bucketed scans
report the hash partitioning of the key, so the sort-merge join needs no
exchange, and the log is scanned and parsed only once.  (Without the
materialisation the optimizer pushes each side's direction filter below the
shuffle and the log would be parsed twice.)  The written table also cuts the
lineage: a lost executor re-reads it instead of re-parsing the log.  Rows
with a null key part can never match; a salt spreads them over buckets
instead of piling them into the bucket of the null hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaywatch.functions.casts import lenient_float
from quaywatch.functions.time import utc_floor
from quaywatch.session import bucketed

JOIN_KEY = ("station_id", "vehicle", "platform", "minute", "salt")

SIDE_COLUMNS = ("partition", "offset", "pos", "published", "poll_time", "station_id", "station_name",
                "station_x", "station_y", "vehicle", "platform", "far_id", "far_name", "far_x",
                "far_y", "delay", "sched_time")


def keyed_entries(entries: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Entries with the poll-time bucket and the null-key salt added."""
    minute = utc_floor("poll_time", bucket_seconds)
    full_key = (F.col("station_id").isNotNull() & F.col("vehicle").isNotNull()
                & F.col("platform").isNotNull() & F.col("poll_time").isNotNull())
    salt = F.when(full_key, F.lit(0)).otherwise(
        F.xxhash64("partition", "offset", "direction", "pos"))
    cols = [c for c in SIDE_COLUMNS if c in entries.columns]
    return entries.select(*cols, "direction", minute.alias("minute"), salt.cast("bigint").alias("salt"))


def _side(shuffled: DataFrame, direction: str, prefix: str) -> DataFrame:
    cols = [c for c in shuffled.columns if c != "direction"]
    return (shuffled.where(F.col("direction") == direction)
            .select(*[F.col(c).alias(prefix + c) for c in cols]))


def co_partition(entries: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Keyed entries written once as a table bucketed on the join key (see module notes)."""
    spark = entries.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return bucketed(keyed_entries(entries, bucket_seconds), JOIN_KEY, buckets, "board_entries")


CONTENT = tuple(c for c in SIDE_COLUMNS if c not in ("partition", "offset", "pos", "published"))


def contenders(shuffled: DataFrame) -> DataFrame:
    """Co-partitioned entries that can still give a row of the keyed table.

    Of the fused rows of an arrival, the table keeps one with the latest
    departure poll.  So where a join key has arrivals, departures polled before the
    latest one never win, and of equal entries one is enough.  A station that many
    pollers watch then joins each arrival with one departure instead of all.
    The entries are already partitioned by the join key; nothing is shuffled.
    """
    key = Window.partitionBy(*JOIN_KEY)
    departure = F.col("direction") == "departure"
    # Equal text fields may still differ by which message they came from; any of them will do.
    distinct = shuffled.groupBy(*JOIN_KEY, "direction", *[c for c in CONTENT if c not in JOIN_KEY]).agg(
        F.min(F.struct("partition", "offset", "pos", "published")).alias("_of"))
    return (distinct.withColumn("_arrivals", F.count_if(~departure).over(key))
            .withColumn("_latest", F.max(F.when(departure, F.col("poll_time"))).over(key))
            .where(~departure | (F.col("_arrivals") == 0) | (F.col("poll_time") == F.col("_latest")))
            .select(*[F.col(f"_of.{c}").alias(c) if c not in CONTENT else F.col(c) for c in SIDE_COLUMNS],
                    "direction", "minute", "salt"))


def join_sides(shuffled: DataFrame) -> DataFrame:
    """Full outer join of the arrival (``a_*``) and departure (``d_*``) rows of co-partitioned entries."""
    a = _side(shuffled, "arrival", "a_")
    d = _side(shuffled, "departure", "d_")
    cond = [a["a_" + k] == d["d_" + k] for k in JOIN_KEY]
    return a.join(d, cond, "full")


def minute_join(entries: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Full outer join of arrival (``a_*``) and departure (``d_*``) rows.

    Keys: equal non-null station id, vehicle and platform, poll times in the
    same ``bucket_seconds`` bucket (a UTC minute by default).
    """
    return join_sides(co_partition(entries, bucket_seconds))


def table_key_present() -> Column:
    """Entries whose own poll time, station and vehicle are all present.

    Only these can produce storable rows: an entry missing one of them can
    never match, so it yields exactly one fused row, and that row is a reject.
    """
    return F.col("poll_time").isNotNull() & F.col("station_id").isNotNull() & F.col("vehicle").isNotNull()


def side_kind(a_present: Column, d_present: Column) -> Column:
    return (F.when(a_present & d_present, F.lit("matched"))
            .when(a_present, F.lit("arrival_only"))
            .otherwise(F.lit("departure_only")))


def merge_sides(joined: DataFrame, clock: Column | None = None, more: dict[str, Column] | None = None) -> DataFrame:
    """Fused liveboard rows from a minute join: the 21 table columns plus both poll times.

    Shared columns take the arrival's value, else the departure's, column by
    column.  ``clock`` stamps ``loaded_at`` (processing time by default);
    ``loaded_at_df`` is the arrival side's read time, else the departure
    side's, when the sides carry one (``a_read_at``/``d_read_at``), else the
    same clock.  ``more`` adds columns computed from the joined row.
    """
    now = clock if clock is not None else F.current_timestamp()

    def either(col: str) -> Column:
        return F.coalesce(F.col("a_" + col), F.col("d_" + col))

    def side(prefix: str, suffix: str) -> list[Column]:
        return [
            F.col(prefix + "far_id").alias("id" + suffix),
            F.col(prefix + "far_name").alias("name" + suffix),
            lenient_float(F.col(prefix + "far_x")).alias("locationx" + suffix),
            lenient_float(F.col(prefix + "far_y")).alias("locationy" + suffix),
            F.col(prefix + "delay").alias("delay" + suffix),
            F.col(prefix + "sched_time").alias("time" + suffix),
        ]

    # A side stamped with its read time (streaming) keeps it through the join state.
    if "a_read_at" in joined.columns:
        read_at = F.coalesce(F.col("a_read_at"), F.col("d_read_at"))
    else:
        read_at = now
    return joined.select(
        now.alias("loaded_at"),
        either("poll_time").alias("timestamp"),
        either("station_id").alias("id"),
        either("station_name").alias("name"),
        lenient_float(either("station_x")).alias("locationx"),
        lenient_float(either("station_y")).alias("locationy"),
        either("vehicle").alias("vehicle"),
        either("platform").alias("platform"),
        *side("a_", "arr"),
        *side("d_", "dep"),
        read_at.alias("loaded_at_df"),
        F.col("a_poll_time").alias("polled_at_arr"),
        F.col("d_poll_time").alias("polled_at_dep"),
        *[c.alias(name) for name, c in (more or {}).items()],
    )
