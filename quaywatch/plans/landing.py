"""Reports over the liveboard table as landed by the append-only sink.

``liveboard_rows`` holds several rows per key (re-polls, platform changes,
batches written twice).  Reports about the stored table first compact it to
one row per key; reports about the load itself read every landed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywatch.functions.schemas import TABLE_COLUMNS
from quaywatch.functions.time import seconds_between, utc_hour, whole_seconds_between
from quaywatch.operators.table import compact_landing, write_table
from quaywatch.session import derived_folder, run_folder
from quaywatch.sources.tables import read_landing, table_path


def _stored(spark, folder):
    return compact_landing(read_landing(spark, folder))


def join_wait_time(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds each landed row waited in the join (write time minus read time), per station and hour."""
    r = read_landing(spark, folder).withColumn("wait_s", seconds_between("loaded_at", "loaded_at_df"))
    one_sided = F.col("polled_at_arr").isNull() | F.col("polled_at_dep").isNull()
    return (r.groupBy("id", utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("wait_s").alias("avg_wait_s"),
                 F.max("wait_s").alias("max_wait_s"), F.count_if(one_sided).alias("one_sided")))


def data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from poll to write per UTC poll hour, with the nearest-rank 95th percentile."""
    r = read_landing(spark, folder).withColumn("fresh_s", seconds_between("loaded_at", "timestamp"))
    return (r.groupBy(utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("fresh_s").alias("avg_fresh_s"),
                 F.max("fresh_s").alias("max_fresh_s"),
                 F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY fresh_s)").alias("p95_fresh_s")))


def _stops(stored: DataFrame) -> DataFrame:
    """Distinct through-train stops with the delays of their latest stored poll."""
    s = stored.where(F.col("timearr").isNotNull() & F.col("timedep").isNotNull())
    latest = F.max_by(F.struct("delayarr", "delaydep"), F.col("timestamp"))
    return (s.groupBy("id", "vehicle", "timearr", "timedep").agg(latest.alias("d"))
            .select("id", "vehicle", "timearr", "timedep", "d.delayarr", "d.delaydep"))


def dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Planned and expected dwell of through trains per station."""
    s = _stops(_stored(spark, folder))
    dwell = whole_seconds_between("timedep", "timearr")
    expected = dwell + F.col("delaydep") - F.col("delayarr")
    return (s.withColumn("dwell_s", dwell).withColumn("expected_s", expected)
            .groupBy("id").agg(F.count(F.lit(1)).alias("stops"), F.avg("dwell_s").alias("avg_dwell_s"),
                               F.max("dwell_s").alias("max_dwell_s"),
                               F.avg("expected_s").alias("avg_expected_s")))


def delay_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Departure delay minus arrival delay of stored rows, per station."""
    s = _stored(spark, folder).where(F.col("delayarr").isNotNull() & F.col("delaydep").isNotNull())
    change = F.col("delaydep") - F.col("delayarr")
    return (s.withColumn("change", change).groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("change").alias("avg_change"),
                 F.count_if(F.col("change") > 0).alias("gained"),
                 F.count_if(F.col("change") < 0).alias("recovered")))


def platform_conflicts(spark: SparkSession, folder: str, bucket_s: int = 900) -> DataFrame:
    """Pairs of different trains occupying one platform at overlapping times.

    Interval self-join without station-wide pairing: each occupation is
    listed under every ``bucket_s`` time bucket it touches, pairs are joined
    per (station, platform, bucket), and a pair is kept only in the bucket
    where its overlap begins, so it is reported once.
    """
    s = _stored(spark, folder).where(
        F.col("platform").isNotNull() & F.col("timearr").isNotNull() & F.col("timedep").isNotNull())
    latest = F.max_by(F.struct("delayarr", "delaydep"), F.col("timestamp"))
    occ = (s.groupBy("id", "vehicle", "platform", "timearr", "timedep").agg(latest.alias("d"))
           .select("id", "platform", "vehicle",
                   (F.col("timearr") + F.make_dt_interval(secs=F.coalesce("d.delayarr", F.lit(0)))).alias("start"),
                   (F.col("timedep") + F.make_dt_interval(secs=F.coalesce("d.delaydep", F.lit(0)))).alias("end")))

    def bucket(c):
        return F.floor(F.unix_seconds(c) / F.lit(bucket_s))

    occ = occ.withColumn("bucket", F.explode(F.sequence(bucket(F.col("start")),
                                                        F.greatest(bucket(F.col("start")), bucket(F.col("end"))))))
    a = occ.select("id", "platform", "bucket", F.col("vehicle").alias("vehicle_a"),
                   F.col("start").alias("start_a"), F.col("end").alias("end_a"))
    b = occ.select("id", "platform", "bucket", F.col("vehicle").alias("vehicle_b"),
                   F.col("start").alias("start_b"), F.col("end").alias("end_b"))
    lo = F.greatest("start_a", "start_b")
    hi = F.least("end_a", "end_b")
    overlap = whole_seconds_between(hi, lo)
    j = (a.join(b, ["id", "platform", "bucket"])
         .where((F.col("vehicle_a") < F.col("vehicle_b")) & (overlap >= 1)
                & (bucket(lo) == F.col("bucket"))))
    return j.select("id", "platform", "vehicle_a", "start_a", "vehicle_b", "start_b",
                    overlap.alias("overlap_s"))


def most_landed_vehicle(landing: DataFrame):
    """The vehicle with the most landed rows (smallest text on ties), as a scalar subquery column."""
    top = (landing.where(F.col("vehicle").isNotNull()).groupBy("vehicle").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.min_by("vehicle", F.struct(-F.col("n"), F.col("vehicle")))))
    return top.scalar()


def vehicle_history(spark: SparkSession, folder: str, vehicle: str | None = None) -> DataFrame:
    """One train's stored rows across stations (default: the most landed vehicle)."""
    landing = read_landing(spark, folder)
    target = F.lit(vehicle) if vehicle is not None else most_landed_vehicle(landing)
    s = compact_landing(landing)
    return (s.where(F.col("vehicle") == target)
            .select("timestamp", "id", "name", "platform", "delayarr", "delaydep", "timearr", "timedep"))


def register_liveboard(spark: SparkSession, path: str, name: str = "liveboard") -> None:
    """Make the stored table at ``path`` a table of the SQL catalog, with its poll dates as partitions."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # the catalog's entry of an external table; its files stay
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.catalog.recoverPartitions(name)


def liveboard_day_scan(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """All stored rows of one UTC poll day, queried with SQL from the catalog table ``liveboard``.

    The compacted landing is stored by poll date when it is first asked for; after that a
    query reads the folder of its day and writes nothing.  ``day`` defaults to the first poll day.
    """
    path = derived_folder(spark, table_path(folder, "liveboard_rows"), "liveboard",
                          lambda out: write_table(_stored(spark, folder), out))
    register_liveboard(spark, path)
    if day is None:
        day = spark.sql("SELECT min(poll_date) AS d FROM liveboard").first()["d"]
    cols = ", ".join(f"`{c}`" for c in TABLE_COLUMNS)
    return spark.sql(f"SELECT {cols} FROM liveboard WHERE poll_date = :day", args={"day": day})


SPELL_COLUMNS = ("platform", "idarr", "timearr", "delayarr", "iddep", "timedep", "delaydep")


def liveboard_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The stored snapshots as spells: one row for each time a train's details at a station stayed the same.

    Written as a table of its own into ``out``; the landing is only read.
    """
    train = Window.partitionBy("id", "vehicle").orderBy("timestamp")
    details = F.struct(*SPELL_COLUMNS)
    changed = F.lag(details).over(train).isNull() | ~details.eqNullSafe(F.lag(details).over(train))
    rows = _stored(spark, folder).withColumn("changed", changed.cast("int"))
    spells = (rows.withColumn("spell", F.sum("changed").over(train)).groupBy("id", "vehicle", "spell")
              .agg(F.min("timestamp").alias("valid_from"), F.max("timestamp").alias("valid_to"),
                   F.count(F.lit(1)).alias("polls"), F.first(details).alias("d")))
    out = out or run_folder(spark, "liveboard-history")
    spells.select("id", "vehicle", "valid_from", "valid_to", "polls", *[f"d.{c}" for c in SPELL_COLUMNS]).write.parquet(out)
    return spark.read.parquet(out)
