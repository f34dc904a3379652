"""Streaming monitors over the log: windows, sessions, deduplication and live train status.

Each monitor is a Structured Streaming query over the message log with a
watermark on event time.  The queries run it until the log is drained and its
last windows are closed, and return all that it wrote.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quaywatch.functions.casts import MAX_EPOCH_SECONDS
from quaywatch.operators.boards import board_entries, board_headers, header_directions
from quaywatch.session import run_folder
from quaywatch.sources.tables import table_path
from quaywatch.streaming.progress import TIME, run_to_end
from quaywatch.streaming.replay import CLOSING_STATION, closing_boards, read_log_stream, without_closing

LATENESS = "1 minute"


def _run(spark: SparkSession, folder: str, build, output_mode: str, name: str, close_after_s: int) -> DataFrame:
    """Run ``build(stream)`` over the log to its end; returns all that it wrote, with ``batch_id``.

    ``close_after_s`` seconds after the newest board the closing boards are polled; 0 leaves windows open.
    """
    base = run_folder(spark, name)
    out, checkpoint, closing = f"{base}/output", f"{base}/checkpoint", f"{base}/closing"
    closing_boards(spark, 0).limit(0).write.parquet(closing)
    stream = read_log_stream(spark, table_path(folder, "board_messages")).unionByName(read_log_stream(spark, closing))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = build(stream).writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    reports = run_to_end(spark, query)
    newest = max((r["newest_event"] for r in reports if r["newest_event"]), default=None)
    if close_after_s and newest:
        second = int(dt.datetime.strptime(newest, TIME).replace(tzinfo=dt.timezone.utc).timestamp())
        closing_boards(spark, min(second + close_after_s, MAX_EPOCH_SECONDS)).write.mode("append").parquet(closing)
        run_to_end(spark, query)
    return spark.read.parquet(out)


def stream_window_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute tumbling windows of shown delays per station and direction, on poll time."""
    def build(stream):
        e = board_entries(stream).where(F.col("station_id").isNotNull()).withWatermark("poll_time", LATENESS)
        return (e.groupBy("station_id", "direction", F.window("poll_time", "5 minutes").alias("w"))
                .agg(F.count(F.lit(1)).alias("entries"), F.count_if(F.col("delay") >= 60).alias("delayed"),
                     F.avg("delay").alias("avg_delay"))
                .select("station_id", "direction", F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "entries", "delayed", "avg_delay"))
    out = _run(spark, folder, build, "append", "window-delay", 3600)
    return without_closing(out, "station_id").drop("batch_id")


def stream_sliding_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Board messages per station in 15-minute windows sliding every 5 minutes."""
    def build(stream):
        h = board_headers(stream).where(F.col("station_id").isNotNull()).withWatermark("poll_time", LATENESS)
        return (h.groupBy("station_id", F.window("poll_time", "15 minutes", "5 minutes").alias("w"))
                .agg(F.count(F.lit(1)).alias("messages"))
                .select("station_id", F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "messages"))
    out = _run(spark, folder, build, "append", "sliding-activity", 3600)
    return without_closing(out, "station_id").drop("batch_id")


def stream_poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Boards received per station, direction and poll minute, emitted as each minute closes."""
    def build(stream):
        h = (header_directions(board_headers(stream)).where(F.col("station_id").isNotNull())
             .withWatermark("poll_time", LATENESS))
        return (h.groupBy("station_id", "direction", F.window("poll_time", "1 minute").alias("w"))
                .agg(F.count(F.lit(1)).alias("boards"))
                .select("station_id", "direction", F.col("w.start").alias("minute"), "boards"))
    out = _run(spark, folder, build, "append", "poll-health", 3600)
    return without_closing(out, "station_id").drop("batch_id")


# A vehicle's sightings belong to one spell while consecutive poll times are at
# most ten minutes apart; the window gap is one microsecond longer so that a
# poll exactly ten minutes after the previous one still extends the spell.
SESSION_GAP = "600000001 microseconds"
SESSION_TAIL_S = 600


def stream_vehicle_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Spells in which a vehicle is continuously seen, closed after ten minutes without sightings."""
    def build(stream):
        e = (board_entries(stream).where(F.col("vehicle").isNotNull() & F.col("poll_time").isNotNull())
             .withWatermark("poll_time", LATENESS))
        # The set of stations of one spell is bounded by the network's size.
        return (e.groupBy("vehicle", F.session_window("poll_time", SESSION_GAP).alias("s"))
                .agg(F.count(F.lit(1)).alias("sightings"), F.collect_set("station_id").alias("_st"),
                     F.max("poll_time").alias("_last"))
                .select("vehicle", F.col("s.start").alias("session_start"),
                        (F.col("_last") + F.expr(f"INTERVAL {SESSION_TAIL_S} SECONDS")).alias("session_end"),
                        "sightings", F.size("_st").cast("bigint").alias("stations")))
    out = _run(spark, folder, build, "append", "vehicle-sessions", 3600)
    return out.where(F.col("vehicle") != CLOSING_STATION).drop("batch_id")


def stream_train_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest sighting per vehicle kept in streaming state; each batch's updates upserted by vehicle."""
    def build(stream):
        e = (board_entries(stream).where(F.col("vehicle").isNotNull() & F.col("poll_time").isNotNull())
             .withWatermark("poll_time", LATENESS))
        order = F.struct("poll_time", "published", "partition", "offset",
                         (F.col("direction") == "departure").alias("dep_first"), "pos")
        latest = F.max_by(F.struct("poll_time", "station_id", "direction", "sched_time", "delay", "platform"),
                          order)
        return (e.groupBy("vehicle").agg(latest.alias("s"))
                .select("vehicle", "s.poll_time", "s.station_id", "s.direction", "s.sched_time", "s.delay",
                        "s.platform"))
    updates = _run(spark, folder, build, "update", "train-status", 0)
    newest = updates.groupBy("vehicle").agg(F.max("batch_id").alias("batch_id"))
    return updates.join(newest, ["vehicle", "batch_id"], "left_semi").drop("batch_id")


DEDUP_HORIZON_S = 600
DEDUP_OUT = "key binary, value binary, partition int, offset bigint, timestamp timestamp"
DEDUP_STATE = "contents array<string>, last_published array<bigint>"
#: Messages are dealt to this many groups by their content. One call of the group function costs far more than a
#: message in it, so there are much fewer groups than messages in a long log, and each still fits a task easily.
DEDUP_GROUPS = 1024


def _dedup_group(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Messages of a group in publish order: keep one unless the previous copy of its content is at most 10 min older."""
    if state.hasTimedOut:
        state.remove()
        return
    horizon = DEDUP_HORIZON_S * 1_000_000
    rows = pd.concat(list(batches), ignore_index=True)
    rows = rows.sort_values(["_micros", "partition", "offset"], kind="mergesort")
    last = dict(zip(*state.get)) if state.exists else {}
    keep = []
    for content, ts in zip(rows["_content"], rows["_micros"].tolist()):
        keep.append(content not in last or ts - last[content] > horizon)
        last[content] = ts
    # Copies that come from now on are newer than the watermark.
    oldest = state.getCurrentWatermarkMs() * 1000 - horizon
    last = {content: ts for content, ts in last.items() if ts > oldest}
    if last:
        state.update((list(last), list(last.values())))
        state.setTimeoutTimestamp((max(last.values()) + horizon) // 1000 + 1)
    elif state.exists:
        state.remove()
    if any(keep):
        yield rows.loc[keep, ["key", "value", "partition", "offset", "timestamp"]]


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The log as a stream with repeated publications (same key and value within 10 minutes) removed.

    The state holds the last publish time of each content (a digest of key and
    value) and expires with the 10-minute watermark on publish time.
    """
    def digest(column: str):
        return F.coalesce(F.sha2(column, 256), F.lit("null"))

    def build(stream):
        m = (stream.withWatermark("timestamp", "10 minutes")
             .select("key", "value", "partition", "offset", "timestamp",
                     F.unix_micros("timestamp").alias("_micros"),
                     F.sha2(F.concat(digest("key"), digest("value")), 256).alias("_content"))
             .withColumn("_group", F.pmod(F.xxhash64("_content"), F.lit(DEDUP_GROUPS))))
        return m.groupBy("_group").applyInPandasWithState(
            _dedup_group, DEDUP_OUT, DEDUP_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    out = _run(spark, folder, build, "append", "dedup", 0)
    return out.drop("batch_id")


OUTAGE_OUT = "station_id string, direction string, last_seen timestamp, alert_at timestamp"


def _outage_group(silent_minutes: int):
    """Alerts of one board, each decided once: when the clock passes the last of the minutes after it."""
    span = silent_minutes + 1

    def decide(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentWatermarkMs()

        def due(minute: int) -> bool:
            return (minute + span) * 60_000 < now

        seen = set(state.get[0]) if state.exists else set()
        if not state.hasTimedOut:
            # A board whose outage would be decided already came too late to count.
            seen |= {int(m) for pdf in batches for m in pdf["minute"].unique() if not due(m)}
        alerts = [m for m in sorted(seen) if due(m) and not any(m + i in seen for i in range(1, span))]
        waiting = sorted(m for m in seen if not due(m))
        if waiting:
            state.update((waiting,))
            state.setTimeoutTimestamp(min((waiting[0] + span) * 60_000, MAX_EPOCH_SECONDS * 1000))
        elif state.exists:
            state.remove()
        if alerts:
            yield pd.DataFrame({"station_id": key[0], "direction": key[1], "last_seen": pd.to_datetime(alerts, unit="m", utc=True),
                                "alert_at": pd.to_datetime([m + span for m in alerts], unit="m", utc=True)})
    return decide


def station_outage_alerts(spark: SparkSession, folder: str, silent_minutes: int = 3) -> DataFrame:
    """One alert for each time a station's board stayed away for ``silent_minutes`` whole minutes.

    The clock is the publish time of the log less one minute for late boards; an
    alert is written as soon as it passes ``alert_at``, whether or not the board comes back.
    """
    def build(stream):
        published = stream.withWatermark("timestamp", LATENESS)
        boards = header_directions(board_headers(published)).where(
            F.col("station_id").isNotNull() & F.col("poll_time").isNotNull())
        return (boards.select("station_id", "direction", "published", F.floor(F.unix_seconds("poll_time") / 60).alias("minute"))
                .groupBy("station_id", "direction")
                .applyInPandasWithState(_outage_group(silent_minutes), OUTAGE_OUT, "minutes array<long>", "append",
                                        GroupStateTimeout.EventTimeTimeout))
    # The closing boards move the clock just past the newest publish time.
    return without_closing(_run(spark, folder, build, "append", "outage-alerts", 61), "station_id").drop("batch_id")
