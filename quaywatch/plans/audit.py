"""Checks of the stored liveboard table against the message log, and its repair after late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.functions.schemas import FIXED_COLUMNS, TABLE_COLUMNS, TABLE_KEY
from quaywatch.functions.time import utc_hour, utc_minute
from quaywatch.operators import table
from quaywatch.operators.align import co_partition, contenders, join_sides, merge_sides, table_key_present
from quaywatch.operators.table import KeyedTable, compact_landing
from quaywatch.plans.boards import late_messages
from quaywatch.plans.entries import read_entries
from quaywatch.session import materialize, run_folder
from quaywatch.sources.tables import read_landing

VALUES = tuple(c for c in FIXED_COLUMNS if c not in TABLE_KEY)


def table_of(entries: DataFrame) -> DataFrame:
    """The liveboard table that ``entries`` give."""
    sides = join_sides(contenders(co_partition(entries.where(table_key_present()))))
    return table.liveboard_rows(merge_sides(sides))


def differs(a: str, b: str) -> Column:
    """Whether two aliased rows differ in a column that comes from the boards; nulls are equal."""
    same = F.lit(True)
    for c in VALUES:
        same = same & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return ~same


def compare_tables(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """``(id, hour, expected, stored, differing)`` per station and UTC hour, from counts and digests alone.

    A digest combines the hashes of a group's rows; nulls count by their column.
    """
    row = [*FIXED_COLUMNS, *[F.col(c).isNull() for c in FIXED_COLUMNS]]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("id", utc_hour("timestamp").alias("hour"), F.lit(name).alias("side"),
                           F.xxhash64(*row).alias("h"), F.xxhash64(F.lit(1), *row).alias("g"))
    both = side(expected, "expected").unionByName(side(stored, "stored"))

    def digest(name: str) -> Column:
        of = F.col("side") == name
        return F.struct(F.count_if(of), *[F.coalesce(F.bit_xor(F.when(of, F.col(c))), F.lit(0)) for c in ("h", "g")])
    return (both.groupBy("id", "hour")
            .agg(F.count_if(F.col("side") == "expected").alias("expected"), F.count_if(F.col("side") == "stored").alias("stored"),
                 (digest("expected") != digest("stored")).alias("differing")))


def store_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per station and hour, how the stored table departs from what the log gives.

    Stations and hours are compared by digests; rows are compared only where
    those differ.  The keys of missing, extra and different rows go to the table ``out``.
    """
    expected = materialize(table_of(read_entries(spark, folder)).select(*FIXED_COLUMNS), "expected-rows")
    span = expected.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).first()
    stored = materialize(compact_landing(read_landing(spark, folder)).select(*FIXED_COLUMNS)
                         .where(F.col("timestamp").between(F.lit(span["first"]), F.lit(span["last"]))), "stored-rows")
    groups = materialize(compare_tables(expected, stored), "audit-groups")
    open_groups = groups.where("differing").select(F.col("id").alias("of"), F.col("hour").alias("at"))

    def opened(rows: DataFrame) -> DataFrame:
        return rows.join(open_groups, (F.col("id") == F.col("of")) & (utc_hour("timestamp") == F.col("at")), "left_semi")
    e, s = opened(expected).alias("e"), opened(stored).alias("s")
    kind = (F.when(F.col("s.id").isNull(), "missing").when(F.col("e.id").isNull(), "extra")
            .when(differs("e", "s"), "different"))
    on = [F.col(f"e.{k}") == F.col(f"s.{k}") for k in TABLE_KEY]
    keys = [F.coalesce(f"e.{k}", f"s.{k}").alias(k) for k in TABLE_KEY]
    out = out or run_folder(spark, "store-audit")
    e.join(s, on, "full").select(*keys, kind.alias("kind")).where(F.col("kind").isNotNull()).write.parquet(out)
    kinds = ("missing", "extra", "different")
    found = (spark.read.parquet(out).groupBy("id", utc_hour("timestamp").alias("hour"))
             .agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds]))
    return (groups.join(found, ["id", "hour"], "left")
            .select("id", "hour", "expected", "stored", *[F.coalesce(k, F.lit(0)).alias(k) for k in kinds]))


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that boards too late for the stream add to the table, change in it or make obsolete.

    Boards meet only within a station and minute, so both tables are built only from those that have late boards.
    """
    late = late_messages(spark, folder).select("partition", "offset")
    entries = read_entries(spark, folder).where(table_key_present()).withColumn("at", utc_minute("poll_time"))
    # Copies of a message share its place in the log.
    late = materialize(late.distinct(), "late-messages")
    touched = entries.join(late, ["partition", "offset"], "left_semi").select("station_id", "at").distinct()
    near = materialize(entries.join(touched, ["station_id", "at"], "left_semi").drop("at"), "late-surroundings")
    before = table_of(near.join(late, ["partition", "offset"], "left_anti")).select(*FIXED_COLUMNS).alias("b")
    after = table_of(near).select(*FIXED_COLUMNS).alias("a")
    change = (F.when(F.col("b.id").isNull(), "added").when(F.col("a.id").isNull(), "removed")
              .when(differs("a", "b"), "changed"))
    joined = before.join(after, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in TABLE_KEY], "full")
    columns = [F.when(F.col("a.id").isNull(), F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c) for c in FIXED_COLUMNS]
    return joined.select(change.alias("change"), *columns).where(F.col("change").isNotNull())


def repair(stored: KeyedTable, corrections: DataFrame) -> None:
    """Apply corrections to a stored table; applying them again changes nothing."""
    now = F.current_timestamp()
    rows = corrections.where("change != 'removed'").select(
        *[now.alias(c) if c not in FIXED_COLUMNS else F.col(c) for c in TABLE_COLUMNS])
    stored.upsert(rows)
    stored.delete(corrections.where("change = 'removed'"))


def late_data_repair(spark: SparkSession, folder: str, stored: KeyedTable | None = None) -> DataFrame:
    """The corrections of the stored table after late data, applied to ``stored`` if given."""
    corrections = materialize(late_corrections(spark, folder), "corrections")
    if stored is not None:
        repair(stored, corrections)
    return corrections
