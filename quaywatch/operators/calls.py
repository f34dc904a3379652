"""Train calls: repeated board snapshots collapsed to one row per call.

A call is (station_id, direction, vehicle, sched_time).  A train stays on a
board for many polls, so the log holds many snapshots of each call.  The
latest snapshot is the one with the greatest poll time, then latest publish
time, then greatest partition, offset and position; the final delay is the
delay of the latest snapshot that shows one.

Everything is one ``groupBy`` with ``max_by`` aggregates, which Spark combines
map-side before the shuffle; unused outputs are pruned by the optimizer, so
reports that need only a few call columns pay only for those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALL_KEY = ("station_id", "direction", "vehicle", "sched_time")


def snapshot_order() -> Column:
    """Total order of the snapshots of one call; larger is later."""
    return F.struct("poll_time", "published", "partition", "offset", "pos")


def call_entries(entries: DataFrame) -> DataFrame:
    """Entries that belong to a call (all call key parts present)."""
    return entries.where(F.col("station_id").isNotNull() & F.col("vehicle").isNotNull()
                         & F.col("sched_time").isNotNull())


def train_calls(entries: DataFrame) -> DataFrame:
    """One row per call with sightings, delays and the latest snapshot's attributes."""
    order = snapshot_order()
    latest = F.max_by(F.struct("platform", "far_id", "far_name", "vehicle_type", "is_extra", "delay"),
                      order)
    with_delay = F.when(F.col("delay").isNotNull(), order)
    agg = (call_entries(entries).groupBy(*CALL_KEY).agg(
        F.min("poll_time").alias("first_seen"),
        F.max("poll_time").alias("last_seen"),
        F.count_distinct("poll_time").alias("polls"),
        F.max_by("delay", with_delay).alias("final_delay"),
        F.max("delay").alias("max_delay"),
        latest.alias("_latest"),
        F.bool_or(F.coalesce(F.col("canceled"), F.lit(False))).alias("was_canceled"),
        F.count(F.lit(1)).alias("snapshots"),
    ))
    return agg.select(
        *CALL_KEY, "first_seen", "last_seen", "polls", "final_delay", "max_delay",
        F.col("_latest.platform").alias("platform"),
        F.col("_latest.far_id").alias("far_id"),
        F.col("_latest.far_name").alias("far_name"),
        F.col("_latest.vehicle_type").alias("vehicle_type"),
        F.col("_latest.is_extra").alias("is_extra"),
        "was_canceled", "snapshots",
    )

