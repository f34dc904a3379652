"""The continuous liveboard job: log stream -> fused rows -> keyed store.

Each side's poll time carries a one-minute watermark.  Matching needs equal
station, vehicle and platform, the same UTC poll minute, and poll times
within one minute of each other; the band bounds the join state, which Spark
evicts once both watermarks pass it, emitting unmatched rows null-padded.

:func:`start_fusion` takes any stream of log records and any batch writer.
:class:`LiveboardSink` is the writer of the stored table: it journals a
micro-batch, finds the best row of each key among all journalled rows of the
hours that the batch touches, and hands those that the batch brought, with exactly
the table columns and full keys, to the store.  So a later write of a key may replace an earlier one, and
stream and batch agree.

Rows that still wait for their other side when a log ends are read from the
join state of the checkpoint, which stays as it is: the job can go on from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quaywatch.functions.schemas import BOARD_READ_SCHEMA, LANDING_COLUMNS, LANDING_SCHEMA, TABLE_COLUMNS, TABLE_KEY
from quaywatch.operators.align import keyed_entries, merge_sides
from quaywatch.operators.boards import entries_from_lists, parse_documents, train_lists
from quaywatch.operators.table import KeyedTable, rejects, resolve_keys, storable
from quaywatch.session import materialize, run_folder
from quaywatch.sources.connectors import publish
from quaywatch.sources.tables import read_log, read_or_empty, table_path
from quaywatch.streaming.progress import REPORT, run_to_end
from quaywatch.streaming.replay import read_log_stream

LATENESS = "1 minute"
BAND_SECONDS = 60
HOUR_SECONDS = 3600
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
JOURNAL_SCHEMA = T.StructType([*LANDING_SCHEMA.fields, T.StructField("poll_hour", T.LongType())])
PROVIDER = "spark.sql.streaming.stateStore.providerClass"

BatchWriter = Callable[[DataFrame, int], None]


def _side(lists: DataFrame, direction: str, prefix: str, lateness: str) -> DataFrame:
    keyed = keyed_entries(entries_from_lists(lists, direction))
    side = keyed.select(*[F.col(c).alias(prefix + c) for c in keyed.columns if c != "direction"],
                        F.current_timestamp().alias(prefix + "read_at"))
    return side.withWatermark(prefix + "poll_time", lateness)


def stream_fusion(messages: DataFrame, lateness: str = LATENESS, band_s: int = BAND_SECONDS,
                  clock: Column | None = None) -> DataFrame:
    """Fused liveboard rows from a stream of log messages (also valid on a batch frame).

    Both sides take their trains from the same shuffled documents, so a micro-batch is parsed once.
    """
    lists = train_lists(parse_documents(messages, BOARD_READ_SCHEMA)).repartition("partition", "offset")
    a = _side(lists, "arrival", "a_", lateness)
    d = _side(lists, "departure", "d_", lateness)
    band = F.expr(f"INTERVAL {band_s} SECONDS")
    # Streaming join state compares keys with nulls equal, so rows with a null
    # key part get a per-row salt (never shared across sides) and an explicit
    # non-null test; they stay unmatched and leave state on eviction.
    cond = ((a["a_station_id"] == d["d_station_id"]) & (a["a_vehicle"] == d["d_vehicle"])
            & (a["a_platform"] == d["d_platform"]) & (a["a_minute"] == d["d_minute"])
            & (a["a_salt"] == d["d_salt"])
            & a["a_station_id"].isNotNull() & a["a_vehicle"].isNotNull() & a["a_platform"].isNotNull()
            & (a["a_poll_time"] >= d["d_poll_time"] - band)
            & (a["a_poll_time"] <= d["d_poll_time"] + band))
    return merge_sides(a.join(d, cond, "full"), clock)


def poll_hour() -> Column:
    return F.floor(F.unix_seconds("timestamp") / HOUR_SECONDS).alias("poll_hour")


class LiveboardSink:
    """Batch writer that keeps the stored table right whatever order rows of a key come in.

    ``folder/journal`` holds every fused row by poll hour and batch; a batch
    written again replaces itself.  ``store(rows, batch_id)`` gets the rows
    to write, by default into a :class:`KeyedTable` in ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: str, store: BatchWriter | None = None):
        self.spark = spark
        self.journal = f"{folder.rstrip('/')}/journal"
        self.table = KeyedTable(spark, folder)
        self.store = store or self.table.upsert

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        (batch.select(*LANDING_COLUMNS[:-1], poll_hour(), F.lit(batch_id).alias("batch_id"))
         .observe(seen, F.collect_set("poll_hour").alias("hours"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("poll_hour", "batch_id").parquet(self.journal))
        hours = seen.get["hours"]
        if hours:
            best = self.winners(self._journalled(hours).withColumnRenamed("batch_id", "written_by"))
            self.store(best.where(F.col("written_by") == batch_id).select(*TABLE_COLUMNS), batch_id)

    def _journalled(self, hours: list[int]) -> DataFrame:
        folders = [f"{self.journal}/poll_hour={h}" for h in hours]
        reader = self.spark.read.schema(JOURNAL_SCHEMA).option("basePath", self.journal)
        return storable(reader.parquet(*folders)).drop("poll_hour")

    @staticmethod
    def winners(rows: DataFrame) -> DataFrame:
        """The best row of each key; the batch that wrote a row has no say in it."""
        return resolve_keys(rows.drop("batch_id"))

    def journalled(self) -> DataFrame:
        """Every fused row written so far, with its batch."""
        return read_or_empty(self.spark, self.journal, JOURNAL_SCHEMA).drop("poll_hour")

    def rejected(self) -> DataFrame:
        """Fused rows kept apart because a key part is null."""
        return rejects(self.journalled())

    def table_with(self, waiting: DataFrame) -> DataFrame:
        """The stored table as it would be with ``waiting`` fused rows added; nothing is written to it.

        Few rows wait at a time, so only the hours in which they were polled are looked through.
        """
        waiting = materialize(storable(waiting).select(*LANDING_COLUMNS[:-1]), "waiting")
        hours = [r[0] for r in waiting.select(poll_hour()).distinct().collect()]
        written = storable(read_or_empty(self.spark, self.journal, JOURNAL_SCHEMA).where(F.col("poll_hour").isin(hours)))
        rivals = written.select(waiting.columns).join(waiting.select(*TABLE_KEY).distinct(), list(TABLE_KEY), "left_semi")
        best = materialize(self.winners(rivals.unionByName(waiting)).select(*TABLE_COLUMNS), "waiting-best")
        kept = self.table.read().select(*TABLE_COLUMNS).join(best.select(*TABLE_KEY), list(TABLE_KEY), "left_anti")
        return kept.unionByName(best)


def fusion_writer(messages: DataFrame, write: BatchWriter, checkpoint: str) -> DataStreamWriter:
    """The fusion of a message stream, written by ``write``; the same ``checkpoint`` continues where it stopped."""
    return (stream_fusion(messages).writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint).foreachBatch(write))


def _with_rocksdb(spark: SparkSession, start: Callable):
    """Start a query whose join state lives in RocksDB, outside the executors' heap."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        return start()
    finally:
        spark.conf.set(PROVIDER, before)


def start_fusion(messages: DataFrame, write: BatchWriter, checkpoint: str, every: str = "1 minute") -> StreamingQuery:
    """Run the continuous job: one micro-batch ``every`` so often until it is stopped."""
    writer = fusion_writer(messages, write, checkpoint).trigger(processingTime=every)
    return _with_rocksdb(messages.sparkSession, writer.start)


def drain_fusion(messages: DataFrame, write: BatchWriter, checkpoint: str) -> list[dict]:
    """Fuse all messages there are now, then stop; returns a report for each micro-batch."""
    spark = messages.sparkSession
    return _with_rocksdb(spark, lambda: run_to_end(spark, fusion_writer(messages, write, checkpoint)))


def join_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Board rows in the join state: ``side``, ``matched`` and the row's columns (``a_*`` or ``d_*``)."""
    def side(store: str, name: str) -> DataFrame:
        rows = (spark.read.format("statestore").option("storeName", f"{store}-keyWithIndexToValue").load(checkpoint)
                .select("value.*"))
        return rows.withColumn("side", F.lit(name))
    return side("left", "arrival").unionByName(side("right", "departure"), allowMissingColumns=True)


def waiting_rows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Fused rows of boards that wait for their other side, as they will leave the state if it never comes."""
    return merge_sides(join_state(spark, checkpoint).where(~F.col("matched")))


def fuse_log(spark: SparkSession, folder: str, base: str) -> tuple[LiveboardSink, list[dict]]:
    """The continuous job over the log table, with its folders under ``base``."""
    sink = LiveboardSink(spark, f"{base}/store")
    return sink, drain_fusion(read_log_stream(spark, table_path(folder, "board_messages")), sink, f"{base}/checkpoint")


def liveboard_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The table after the log went through the continuous job and nothing waits any more.

    ``base`` holds the stored table and the checkpoint; giving it again goes on
    from there with the messages that have come since.
    """
    base = base or run_folder(spark, "liveboard-stream")
    sink, _ = fuse_log(spark, folder, base)
    return sink.table_with(waiting_rows(spark, f"{base}/checkpoint"))


def liveboard_replay(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Finite replay of the archived log, rows near its end included; the checkpoint under ``base`` can be resumed."""
    return liveboard_stream(spark, folder, base or run_folder(spark, "liveboard-replay"))


def liveboard_stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The job stopped after the first half of the log and started again from its checkpoint for the rest.

    Both halves, cut by publish time, are published to a topic folder, the second one while the job is down.
    """
    base = run_folder(spark, "liveboard-restart")
    log = read_log(spark, folder)
    middle = log.select(F.timestamp_micros(F.expr("percentile_approx(unix_micros(timestamp), 0.5)"))).first()[0]
    sink = LiveboardSink(spark, f"{base}/store")
    for half in (log.where(F.col("timestamp") < F.lit(middle)), log.where(F.col("timestamp") >= F.lit(middle))):
        publish(half, folder=f"{base}/topic")
        drain_fusion(read_log_stream(spark, f"{base}/topic"), sink, f"{base}/checkpoint")
    return sink.table_with(waiting_rows(spark, f"{base}/checkpoint"))


def _reports(spark: SparkSession, reports: list[dict]) -> DataFrame:
    """Batch reports as rows; one row of a few numbers for each micro-batch."""
    names = [c.split()[0] for c in REPORT.split(", ")]
    texts = spark.createDataFrame([tuple(r[n] for n in names) for r in reports], REPORT.replace("timestamp", "string"))
    times = {n: F.to_timestamp(n, "yyyy-MM-dd'T'HH:mm:ss.SSSX") for n in ("newest_event", "watermark")}
    return texts.withColumns({n: F.when(F.unix_seconds(t) > 0, t) for n, t in times.items()})


def stream_watermark_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch of the fusion stream: input rows, rows dropped as late, state size, watermark."""
    _, reports = fuse_log(spark, folder, run_folder(spark, "watermark-drops"))
    return _reports(spark, reports).drop("newest_event")


def join_state_eviction(spark: SparkSession, folder: str) -> DataFrame:
    """When unmatched boards leave the join state, and which still wait there.

    One row per side and batch that emitted such rows, with the event time
    between the oldest poll and the batch's watermark; rows still in state have
    no batch and are compared with the last watermark.
    """
    base = run_folder(spark, "state-eviction")
    sink, reports = fuse_log(spark, folder, base)
    rows = sink.journalled().unionByName(waiting_rows(spark, f"{base}/checkpoint"), allowMissingColumns=True)
    side = (F.when(F.col("polled_at_dep").isNull(), F.lit("arrival_only"))
            .when(F.col("polled_at_arr").isNull(), F.lit("departure_only")))
    g = (rows.withColumn("side", side).where(F.col("side").isNotNull()).groupBy("batch_id", "side")
         .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("oldest_poll"),
              F.max("timestamp").alias("newest_poll")))
    # The first batch has no watermark yet; it emits the rows that can never match.
    marks = _reports(spark, reports).select("batch_id", "watermark")
    last = marks.agg(F.max("watermark").alias("watermark")).select(F.lit(None).cast("long").alias("batch_id"), "watermark")
    marks = F.broadcast(marks.unionByName(last))
    return (g.join(marks, g["batch_id"].eqNullSafe(marks["batch_id"]), "left").drop(marks["batch_id"])
            .withColumn("wait_s", F.unix_seconds("watermark") - F.unix_seconds("oldest_poll")))
