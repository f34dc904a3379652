"""Keyed-table semantics of the liveboard: rejects, key resolution, compaction, merge.

The table key is (timestamp, id, vehicle).  Platform is part of the join key
but not of the table key, so re-polls and platform changes within one second
compete for a key.  The winner is chosen by content, never by arrival order,
so batch and streaming runs and reruns agree:

1. rows with both sides present,
2. latest departure poll time (nulls last),
3. latest arrival poll time (nulls last),
4. for landed rows, latest ``loaded_at`` then largest ``batch_id``,
5. smallest fixed column values in table order (nulls last).

Resolution is a ``row_number() == 1`` window, which Spark plans with a
per-partition group limit before the shuffle, so repeated keys are thinned
map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywatch.functions.schemas import FIXED_COLUMNS, TABLE_COLUMNS, TABLE_KEY, TABLE_SCHEMA
from quaywatch.functions.time import utc_date
from quaywatch.session import materialize
from quaywatch.sources.tables import read_or_empty

REJECT_REASONS = (("timestamp", "null_timestamp"), ("id", "null_id"), ("vehicle", "null_vehicle"))


def reject_reason() -> Column:
    """The first null key part, as 'null_timestamp', 'null_id' or 'null_vehicle'."""
    expr = None
    for col, reason in REJECT_REASONS:
        expr = (F.when(F.col(col).isNull(), F.lit(reason)) if expr is None
                else expr.when(F.col(col).isNull(), F.lit(reason)))
    return expr


def key_present() -> Column:
    return F.col("timestamp").isNotNull() & F.col("id").isNotNull() & F.col("vehicle").isNotNull()


def storable(fused: DataFrame) -> DataFrame:
    return fused.where(key_present())


def rejects(fused: DataFrame) -> DataFrame:
    """Fused rows that cannot be stored, with the reason."""
    return fused.where(~key_present()).select(reject_reason().alias("reason"), *fused.columns)


def precedence(columns: list[str], landed: Column | None = None) -> list[Column]:
    """Ordering of competing rows of one key, best first.

    Rows of a landing (frames with ``batch_id``) break ties by write time,
    batch and platform before the remaining columns; ``landed`` restricts
    that to the rows it marks, so freshly fused rows in the same window keep
    the plain content order.
    """
    both = F.col("polled_at_arr").isNotNull() & F.col("polled_at_dep").isNotNull()
    order = [both.desc(), F.col("polled_at_dep").desc_nulls_last(),
             F.col("polled_at_arr").desc_nulls_last()]
    if "batch_id" in columns:
        def only_landed(c: str) -> Column:
            return F.col(c) if landed is None else F.when(landed, F.col(c))
        order += [only_landed("loaded_at").desc_nulls_last(), only_landed("batch_id").desc_nulls_last(),
                  only_landed("platform").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in FIXED_COLUMNS if c not in TABLE_KEY]
    return order


def resolve_keys(rows: DataFrame, extra_order: list[Column] | None = None,
                 landed: Column | None = None) -> DataFrame:
    """One row per (timestamp, id, vehicle): the best row by :func:`precedence`."""
    order = (extra_order or []) + precedence(rows.columns, landed)
    w = Window.partitionBy(*TABLE_KEY).orderBy(*order)
    return (rows.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def liveboard_rows(fused: DataFrame) -> DataFrame:
    """The stored table from fused rows: rejects removed, keys resolved, table columns."""
    return resolve_keys(storable(fused)).select(*TABLE_COLUMNS)


def compact_landing(landing: DataFrame) -> DataFrame:
    """One row per key of an append-only landing, as the keyed store would hold it."""
    return resolve_keys(landing).select(*TABLE_COLUMNS)


def merge_into(old_landing: DataFrame, new_fused: DataFrame) -> DataFrame:
    """Upsert freshly fused rows into the landed table: a new row replaces the old row of its key.

    Both inputs are resolved in one window over their union (new rows rank
    first), so the merge costs one shuffle.
    """
    new = (storable(new_fused)
           .select(*TABLE_COLUMNS, "polled_at_arr", "polled_at_dep")
           .withColumn("batch_id", F.lit(None).cast("bigint"))
           .withColumn("_source", F.lit(0)))
    old = old_landing.select(*TABLE_COLUMNS, "polled_at_arr", "polled_at_dep", "batch_id",
                             F.lit(1).alias("_source"))
    return resolve_keys(new.unionByName(old), [F.col("_source").asc()],
                        landed=F.col("_source") == 1).select(*TABLE_COLUMNS)


def poll_date() -> Column:
    """Storage partition of a table row: the UTC date of its poll time."""
    return utc_date("timestamp").alias("poll_date")


def write_table(table: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the table partitioned by poll date, or add its rows with the mode ``append``.

    Dynamic partition overwrite replaces exactly the days present in
    ``table``, so rerunning a load over the same input gives the same files'
    content, and days not in the input stay as they are.  Rebalancing brings a
    day together in files of a fit size and splits a day that is too large for
    one task, however many of its rows one station has.
    """
    (table.withColumn("poll_date", poll_date())
     .hint("rebalance", "poll_date")
     .write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("poll_date")
     .parquet(path))


class KeyedTable:
    """The stored liveboard table in a folder: one row per key, partitioned by UTC poll date.

    ``folder/table`` holds the 21 table columns, ``folder/applied`` the ids of
    the batches written so far.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/table"
        self.applied_path = f"{folder.rstrip('/')}/applied"

    def read(self) -> DataFrame:
        """All stored rows, with ``poll_date`` for pruning; no rows before the first write."""
        schema = T.StructType([*TABLE_SCHEMA.fields, T.StructField("poll_date", T.DateType())])
        return read_or_empty(self.spark, self.path, schema)

    def applied(self, batch_id: int) -> bool:
        schema = T.StructType([T.StructField("batch_id", T.LongType())])
        return bool(read_or_empty(self.spark, self.applied_path, schema).where(F.col("batch_id") == batch_id).head(1))

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Store ``rows`` (one per key); each replaces the stored row of its key.

        Rows of new keys are added to their days; only days in which a stored
        row is replaced are read and written again.  A batch that was applied
        before changes nothing; one that failed halfway is applied again with the
        same result, since its rows then replace themselves.
        """
        if batch_id is not None and self.applied(batch_id):
            return
        rows = rows.select(*TABLE_COLUMNS)
        if not self.read().head(1):
            write_table(rows, self.path)
        else:
            new = materialize(rows, "upsert")
            replaced = self._days_with(new)
            again = F.col("poll_date").isin(replaced)
            dated = new.withColumn("poll_date", poll_date())
            write_table(dated.where(~again).drop("poll_date"), self.path, "append")
            if replaced:
                self._rewrite(dated.where(again).drop("poll_date"), replaced, keep_new=True)
        if batch_id is not None:
            record = self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
            record.coalesce(1).write.mode("append").parquet(self.applied_path)

    def delete(self, keys: DataFrame) -> None:
        """Remove the rows of ``keys``; keys that are not stored don't matter."""
        keys = materialize(keys.select(*TABLE_KEY), "delete")
        self._rewrite(keys, self._days_with(keys), keep_new=False)

    def _days_with(self, keys: DataFrame) -> list:
        """Days in which some of ``keys`` are stored."""
        days = [r[0] for r in keys.select(poll_date()).distinct().collect()]
        stored = self.read().where(F.col("poll_date").isin(days)).select(*TABLE_KEY, "poll_date")
        found = stored.join(keys.select(*TABLE_KEY), list(TABLE_KEY), "left_semi")
        return [r[0] for r in found.select("poll_date").distinct().collect()]

    def _rewrite(self, new: DataFrame, days: list, keep_new: bool) -> None:
        if not days:
            return
        same_day = self.read().where(F.col("poll_date").isin(days))
        kept = same_day.join(new.select(*TABLE_KEY), list(TABLE_KEY), "left_anti").select(*TABLE_COLUMNS)
        # The days are overwritten while they are read, so the merged rows are written elsewhere first.
        merged = materialize(kept.unionByName(new) if keep_new else kept, "rewritten-days")
        write_table(merged, self.path)
        filled = {r[0] for r in merged.select(poll_date()).distinct().collect()}
        for day in set(days) - filled:
            merged.limit(0).write.mode("overwrite").parquet(f"{self.path}/poll_date={day}")
