"""Monitoring reports over train calls (repeated snapshots collapsed per call).

All reports share :func:`quaywatch.operators.calls.train_calls`; each adds one
aggregation or window on top.  Per-day rankings use ``rank``/``dense_rank``
filters, which Spark evaluates with a partial group limit before the shuffle,
so a day's ranking never gathers all of that day's calls in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywatch.functions.time import utc_date, utc_hour, whole_seconds_between
from quaywatch.operators import calls as C
from quaywatch.plans.entries import read_entries
from quaywatch.session import materialize

ON_TIME_THRESHOLD_S = 300
DELAYED_S = 60


def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return C.train_calls(read_entries(spark, folder))


def train_calls(spark: SparkSession, folder: str) -> DataFrame:
    """One row per train call with first and last sighting and delays."""
    return _calls(spark, folder).select(
        "station_id", "direction", "vehicle", "sched_time", "first_seen", "last_seen", "polls",
        "final_delay", "max_delay", "platform", "was_canceled")


def delay_by_station_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, delayed calls and delays per station, direction and scheduled UTC hour."""
    c = _calls(spark, folder)
    return (c.groupBy("station_id", "direction", utc_hour("sched_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("final_delay") >= DELAYED_S).alias("delayed"),
                 F.avg("final_delay").alias("avg_delay"),
                 F.max("final_delay").alias("max_delay")))


def punctuality_daily(spark: SparkSession, folder: str, threshold_s: int = ON_TIME_THRESHOLD_S) -> DataFrame:
    """On-time share per station, direction and day over completed, non-cancelled calls."""
    c = _calls(spark, folder).where(F.col("final_delay").isNotNull() & ~F.col("was_canceled"))
    return (c.groupBy("station_id", "direction", utc_date("sched_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("final_delay") < threshold_s).alias("on_time"))
            .withColumn("share", F.col("on_time") / F.col("calls")))


def top_delayed_calls(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most delayed calls of each UTC day (ties at the cut kept)."""
    c = (_calls(spark, folder).where(F.col("final_delay").isNotNull())
         .withColumn("day", utc_date("sched_time")))
    w = Window.partitionBy("day").orderBy(F.col("final_delay").desc())
    return (c.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
            .select("day", "rank", "station_id", "direction", "vehicle", "sched_time", "final_delay"))


def busiest_stations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per UTC day, the stations ranked in the top k by distinct calls (dense rank)."""
    c = _calls(spark, folder)
    per_day = (c.groupBy(utc_date("sched_time").alias("day"), "station_id")
               .agg(F.count(F.lit(1)).alias("calls")))
    w = Window.partitionBy("day").orderBy(F.col("calls").desc())
    return (per_day.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= k)
            .select("day", "station_id", "calls", "rank"))


def vehicle_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and extra calls per station, direction and vehicle type."""
    c = _calls(spark, folder)
    return (c.groupBy("station_id", "direction", "vehicle_type")
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("is_extra")).alias("extra")))


def origin_destination_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and mean final delay per polled station, direction and far station."""
    c = _calls(spark, folder).where(F.col("far_id").isNotNull())
    return (c.groupBy("station_id", "direction", "far_id")
            .agg(F.count(F.lit(1)).alias("calls"), F.avg("final_delay").alias("avg_final_delay")))


# Final-delay buckets in seconds: label and lower bound (inclusive); below the first bound is 'early'.
DELAY_BUCKETS = (("on_time", 0), ("1-5m", 60), ("5-15m", 300), ("15-30m", 900), ("30m+", 1800))


def delay_bucket(delay: Column) -> Column:
    """Bucket label of a final delay: 'early' below 0 s, the buckets above, 'unknown' when null."""
    expr = F.when(delay.isNull(), F.lit("unknown")).when(delay < 0, F.lit("early"))
    for i, (label, low) in enumerate(DELAY_BUCKETS):
        upper = DELAY_BUCKETS[i + 1][1] if i + 1 < len(DELAY_BUCKETS) else None
        expr = expr.when(delay < upper, F.lit(label)) if upper is not None else expr.otherwise(F.lit(label))
    return expr


def delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Train calls per station, direction and final-delay bucket."""
    c = _calls(spark, folder)
    return (c.groupBy("station_id", "direction", delay_bucket(F.col("final_delay")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("calls")))


def cancellations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and cancelled calls per station, direction and day."""
    c = _calls(spark, folder)
    return (c.groupBy("station_id", "direction", utc_date("sched_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("was_canceled")).alias("canceled")))


def delay_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots where a call's shown delay differs from its previous shown delay."""
    e = C.call_entries(read_entries(spark, folder)).where(F.col("delay").isNotNull())
    w = Window.partitionBy(*C.CALL_KEY).orderBy("poll_time", "published", "partition", "offset", "pos")
    return (e.withColumn("old_delay", F.lag("delay").over(w))
            .where(F.col("old_delay").isNotNull() & (F.col("old_delay") != F.col("delay")))
            .select(*C.CALL_KEY, "poll_time", "old_delay", F.col("delay").alias("new_delay")))


def delay_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Call counts and delay sums per (station, direction, day), per station and overall."""
    c = _calls(spark, folder).withColumn("day", utc_date("sched_time"))
    g = c.groupingSets([["station_id", "direction", "day"], ["station_id"], []],
                       "station_id", "direction", "day")
    out = g.agg(F.count(F.lit(1)).alias("calls"),
                F.sum(F.col("final_delay").cast("bigint")).alias("delay_sum"),
                F.count_if(F.col("final_delay") >= DELAYED_S).alias("delayed"),
                F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("station_direction_day"))
             .when(F.col("_gid") == 3, F.lit("station")).otherwise(F.lit("all")))
    return out.select(level.alias("level"), "station_id", "direction", "day", "calls",
                      F.coalesce(F.col("delay_sum"), F.lit(0).cast("bigint")).alias("delay_sum"),
                      "delayed")


def platform_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trains and calls per station, platform and scheduled UTC hour."""
    c = _calls(spark, folder).where(F.col("platform").isNotNull())
    return (c.groupBy("station_id", "platform", utc_hour("sched_time").alias("hour"))
            .agg(F.count_distinct("vehicle").alias("trains"), F.count(F.lit(1)).alias("calls")))


def vehicle_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's calls of a UTC day as ordered station and time lists.

    The list of one vehicle-day is bounded by the calls a train makes in a day.
    """
    c = _calls(spark, folder)
    stop = F.struct(F.col("sched_time").alias("t"),
                    (F.col("direction") != "arrival").alias("d"),
                    F.col("station_id").alias("s"))
    g = (c.groupBy("vehicle", utc_date("sched_time").alias("day"))
         .agg(F.array_sort(F.collect_list(stop)).alias("_stops")))
    return g.select("vehicle", "day", F.size("_stops").alias("calls"),
                    F.transform("_stops", lambda x: x["s"]).alias("stations"),
                    F.transform("_stops", lambda x: x["t"]).alias("times"))


def delay_rank_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ranking of stations by mean final departure delay."""
    c = _calls(spark, folder).where((F.col("direction") == "departure") & F.col("final_delay").isNotNull())
    per = (c.groupBy(utc_date("sched_time").alias("day"), "station_id")
           .agg(F.count(F.lit(1)).alias("calls"), F.avg("final_delay").alias("avg_delay")))
    w = Window.partitionBy("day").orderBy(F.col("avg_delay").desc())
    return per.withColumn("rank", F.rank().over(w))


def delay_anomalies(spark: SparkSession, folder: str, z_min: float = 3.0) -> DataFrame:
    """Station-hours whose mean delay lies at least ``z_min`` standard deviations above the station's mean."""
    hours = materialize(delay_by_station_hour(spark, folder).where(F.col("avg_delay").isNotNull()))
    stats = (hours.groupBy("station_id", "direction")
             .agg(F.avg("avg_delay").alias("mu"), F.stddev_pop("avg_delay").alias("sigma")))
    j = hours.join(stats, ["station_id", "direction"])
    z = (F.col("avg_delay") - F.col("mu")) / F.col("sigma")
    return (j.where(F.col("sigma") > 0).withColumn("z", z).where(F.col("z") >= z_min)
            .select("station_id", "direction", "hour", "avg_delay", "mu", "sigma", "z"))


def approx_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of final delays per station and direction (bounded-memory sketch)."""
    c = _calls(spark, folder).where(F.col("final_delay").isNotNull())
    q = F.percentile_approx("final_delay", [0.5, 0.9, 0.99], accuracy)
    g = c.groupBy("station_id", "direction").agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
    return g.select("station_id", "direction", "calls",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def transfer_connections(spark: SparkSession, folder: str, min_s: int = 120, max_s: int = 900) -> DataFrame:
    """Arrival/departure pairs at a station with departure expected 2 to 15 minutes after arrival.

    A range join: departures are bucketed by expected time in ``max_s``
    buckets; each arrival probes the bucket of ``expected + min_s`` and the next
    one, which covers the whole window, so no station-wide pairing happens.
    """
    c = materialize(_calls(spark, folder).where(~F.col("was_canceled"))
                    .select("station_id", "direction", "vehicle", "sched_time", "final_delay"))
    expected = F.col("sched_time") + F.make_dt_interval(secs=F.coalesce(F.col("final_delay"), F.lit(0)))
    c = c.withColumn("expected", expected)

    def bucket(ts):
        return F.floor(F.unix_seconds(ts) / F.lit(max_s))

    arr = (c.where(F.col("direction") == "arrival")
           .select("station_id", F.col("vehicle").alias("arr_vehicle"),
                   F.col("expected").alias("arr_expected"))
           .withColumn("bucket", F.explode(F.array(
               bucket(F.col("arr_expected")), bucket(F.col("arr_expected")) + 1))))
    dep = (c.where(F.col("direction") == "departure")
           .select("station_id", F.col("vehicle").alias("dep_vehicle"),
                   F.col("expected").alias("dep_expected"))
           .withColumn("bucket", bucket(F.col("dep_expected"))))
    slack = whole_seconds_between(F.col("dep_expected"), F.col("arr_expected"))
    j = arr.join(dep, ["station_id", "bucket"])
    return (j.where((F.col("arr_vehicle") != F.col("dep_vehicle")) & slack.between(min_s, max_s))
            .select("station_id", "arr_vehicle", "arr_expected", "dep_vehicle", "dep_expected",
                    slack.alias("slack_s")))


MAX_RUN_S = 6 * 3600


def segment_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Running time and change of delay between successive polled stations.

    A trip is a departure whose train's next call is an arrival elsewhere, at most
    six hours later: vehicle ids return every day.
    """
    order = Window.partitionBy("vehicle").orderBy("sched_time", "direction", "station_id")
    c = _calls(spark, folder).where(~F.col("was_canceled")).select(
        "vehicle", "sched_time", "direction", "station_id", "final_delay")
    following = F.lead(F.struct("sched_time", "direction", "station_id", "final_delay")).over(order)
    run = whole_seconds_between(F.col("next.sched_time"), F.col("sched_time"))
    gain = F.col("next.final_delay").cast("long") - F.col("final_delay")
    return (c.withColumn("next", following)
            .where((F.col("direction") == "departure") & (F.col("next.direction") == "arrival")
                   & (F.col("next.station_id") != F.col("station_id")) & (run <= MAX_RUN_S))
            .groupBy(F.col("station_id").alias("from_station"), F.col("next.station_id").alias("to_station"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg(run).alias("avg_run_s"), F.avg(gain).alias("avg_gain_s"),
                 F.count_if(gain > 0).alias("slower")))


def shown_delay_accuracy(spark: SparkSession, folder: str, step_min: int = 10) -> DataFrame:
    """Shown against final delay per station, direction and minutes left until the train is due.

    Of several snapshots of a call at one poll time the last one counts.
    """
    e = C.call_entries(read_entries(spark, folder)).where(F.col("delay").isNotNull())
    shown = e.groupBy(*C.CALL_KEY, "poll_time").agg(F.max_by("delay", C.snapshot_order()).alias("delay"))
    final = F.max_by("delay", F.struct("poll_time")).over(Window.partitionBy(*C.CALL_KEY))
    left = whole_seconds_between(F.col("sched_time"), F.col("poll_time"))
    error = F.col("final").cast("long") - F.col("delay")
    return (shown.withColumn("final", final).where(F.col("poll_time") <= F.col("sched_time"))
            .groupBy("station_id", "direction", (F.floor(left / (60 * step_min)) * step_min).alias("lead_min"))
            .agg(F.count(F.lit(1)).alias("observations"), F.avg(error).alias("mean_error"),
                 F.avg(F.abs(error)).alias("mean_abs_error")))
