"""Queries of the fusion pipeline: message log to the stored liveboard table.

Every function takes ``(spark, folder)``, where ``folder`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.functions.schemas import TABLE_COLUMNS, TABLE_KEY
from quaywatch.functions.time import utc_date
from quaywatch.operators import boards, table
from quaywatch.operators.align import co_partition, contenders, join_sides, merge_sides, minute_join, side_kind, table_key_present
from quaywatch.session import run_folder
from quaywatch.sources.tables import read_landing, read_log


def fused_rows(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Fused rows of the whole log, with both sides' poll times kept."""
    entries = boards.board_entries(read_log(spark, folder))
    return merge_sides(minute_join(entries), clock)


def read_message_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log with its declared layout, key and value decoded to text."""
    return boards.decode_log(read_log(spark, folder))


def parse_boards(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message that is a JSON object: header fields and train counts."""
    h = boards.board_headers(read_log(spark, folder))
    return h.select("partition", "offset", "poll_epoch", "station_id", "station_name",
                    "location_x", "location_y", "n_arrivals", "n_departures")


def board_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per train per board snapshot."""
    return boards.board_entries(read_log(spark, folder)).select(*boards.ENTRY_COLUMNS)


def corrupt_records(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose value is null, not JSON, or JSON but not an object."""
    return boards.corrupt_records(read_log(spark, folder))


def minute_join_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The minute join, one labelled row per pair or unmatched entry."""
    j = minute_join(boards.board_entries(read_log(spark, folder)))
    kind = side_kind(F.col("a_partition").isNotNull(), F.col("d_partition").isNotNull())
    return j.select(kind.alias("kind"),
                    F.col("a_partition").alias("arr_partition"), F.col("a_offset").alias("arr_offset"),
                    F.col("a_pos").alias("arr_pos"),
                    F.col("d_partition").alias("dep_partition"), F.col("d_offset").alias("dep_offset"),
                    F.col("d_pos").alias("dep_pos"))


def board_fusion(spark: SparkSession, folder: str) -> DataFrame:
    """All fused rows of the log before key resolution (21 table columns)."""
    return fused_rows(spark, folder).select(*TABLE_COLUMNS)


def load_liveboard(spark: SparkSession, folder: str, out: str, clock=None) -> dict[str, str]:
    """The load job: message log to the stored table, its rejects and the quarantine.

    Writes ``out/table`` (one row per key, partitioned by UTC poll date),
    ``out/rejects`` (rows with a null key part) and ``out/quarantine`` (messages
    that are not board documents), both partitioned by UTC publish date.  A rerun
    over the same log overwrites exactly the same days; what other days' loads
    left stays.  The log is parsed once: the keyed entries are written bucketed
    on the join key, and the table and the rejects are two filtered reads of them
    (an entry missing a key part never matches, so its rejects need no join).
    """
    log = read_log(spark, folder)
    shuffled = co_partition(boards.board_entries(log))
    stored = table.liveboard_rows(merge_sides(join_sides(contenders(shuffled.where(table_key_present()))), clock))
    sides = join_sides(shuffled.where(~table_key_present()))
    published = F.coalesce("a_published", "d_published")
    rejected = table.rejects(merge_sides(sides, clock, {"publish_date": utc_date(published)}))
    corrupt = boards.corrupt_records(log).withColumn("publish_date", utc_date("published"))
    paths = {name: f"{out.rstrip('/')}/{name}" for name in ("table", "rejects", "quarantine")}
    table.write_table(stored, paths["table"])
    for rows, name in ((rejected, "rejects"), (corrupt, "quarantine")):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("publish_date").parquet(paths[name]))
    return paths


def liveboard_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored liveboard table: one row per poll time, station and vehicle.

    Runs :func:`load_liveboard` into a new run folder and reads the written
    table back.
    """
    paths = load_liveboard(spark, folder, run_folder(spark, "liveboard-load"))
    return spark.read.parquet(paths["table"]).select(*TABLE_COLUMNS)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fused rows with a null key part, which the table cannot store."""
    r = table.rejects(fused_rows(spark, folder))
    return r.select("reason", "timestamp", "id", "vehicle", "platform", "delayarr", "delaydep",
                    "timearr", "timedep")


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Table keys that more than one fused row competes for."""
    rows = table.storable(fused_rows(spark, folder))
    both = F.col("polled_at_arr").isNotNull() & F.col("polled_at_dep").isNotNull()
    return (rows.groupBy(*TABLE_KEY)
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.count_distinct("platform").alias("platforms"),
                 F.count_if(both).alias("matched"))
            .where(F.col("candidates") > 1))


def fusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: matched, one-sided, joined and stored row counts.

    Joined and stored counts come from the same fused rows (the log is parsed
    once into the bucketed entries both branches read); the stored branch
    resolves keys first, both are reduced per station, and only the small
    per-station results are joined.
    """
    fused = fused_rows(spark, folder)
    a, d = F.col("polled_at_arr").isNotNull(), F.col("polled_at_dep").isNotNull()
    joined = fused.groupBy("id").agg(
        F.count_if(a & d).alias("matched"),
        F.count_if(a & ~d).alias("arrival_only"),
        F.count_if(~a & d).alias("departure_only"))
    stored = table.liveboard_rows(fused).groupBy("id").agg(F.count(F.lit(1)).alias("stored"))
    out = joined.join(stored, joined["id"].eqNullSafe(stored["id"]), "left")
    return out.select(
        joined["id"], "matched", "arrival_only", "departure_only",
        (F.col("matched") + F.col("arrival_only") + F.col("departure_only")).alias("joined"),
        F.coalesce(F.col("stored"), F.lit(0)).alias("stored"))


def compaction_job(spark: SparkSession, folder: str, out: str) -> str:
    """Write the landing compacted to one row per key into ``out`` (a separate folder; the landing is only read)."""
    table.write_table(table.compact_landing(read_landing(spark, folder)), out)
    return out


def liveboard_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The append-only landing compacted to one row per key, written to its own folder and read back."""
    out = compaction_job(spark, folder, run_folder(spark, "liveboard-compacted"))
    return spark.read.parquet(out).select(*TABLE_COLUMNS)


def table_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the compacted table with a non-null station id."""
    return table.compact_landing(read_landing(spark, folder)).agg(F.count("id").alias("rows"))


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten rows of the compacted table in key order."""
    t = table.compact_landing(read_landing(spark, folder))
    return (t.orderBy(*[F.col(k).asc() for k in TABLE_KEY]).limit(10)
            .select("timestamp", "id", "vehicle", "platform", "delayarr", "delaydep", "loaded_at"))


def merge_job(spark: SparkSession, folder: str, out: str, clock=None) -> str:
    """Upsert rows fused from the log into the landed table and write the result to ``out``.

    Keys present only in the landing keep their row unchanged; a key fused
    from the log replaces the landed row.  Rerunning over the same inputs
    rewrites the same days with the same rows.
    """
    table.write_table(table.merge_into(read_landing(spark, folder), fused_rows(spark, folder, clock)), out)
    return out


def liveboard_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Rows fused from the log upserted into the landed table, one row per key (written, then read back)."""
    out = merge_job(spark, folder, run_folder(spark, "liveboard-merged"))
    return spark.read.parquet(out).select(*TABLE_COLUMNS)


def landing_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the landing with more than one row: rows, distinct rows (nulls equal), batches."""
    landing = read_landing(spark, folder)
    whole_row = F.struct(*[F.col(c) for c in landing.columns])
    return (landing.groupBy(*TABLE_KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(whole_row).alias("distinct_rows"),
                 F.count_distinct("batch_id").alias("batches"))
            .where(F.col("rows") > 1))
