"""Sharding: deal documents into shards that all carry the corpus's mixture of sources.

Rows of a source are put in a seeded random order; a row's place in that order
divided by the source's size is its fractional rank.  Sorted by fractional
rank, any run of rows holds the sources in proportion, so equal cuts of that
order give shards with the same mixture and sizes at most one row apart.

Neither order is made in one task.  Rows fall into slices of the order (by
hash, then by fractional rank); small per-slice counts give each slice its
offset, and only rows of one slice are sorted together, so a source with a
third of all rows spreads over many tasks.  Texts never move.

Defined results for odd rows: a null source is a source of its own; null text
has size 1; repeated rows all get their own slot; an empty table gives an
empty result; further columns pass through, whatever their names, except that
``shard`` and ``slot`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywatch.sources.tables import read_table

SLICE_ROWS = 50_000


def _positions(rows: DataFrame, keys: list[str], slice_no: Column, order: list[Column], into: str) -> DataFrame:
    """Adds the 0-based position of each row in ``order`` within ``keys``, found slice by slice.

    ``slice_no`` must not decrease along ``order``.  Only one count per slice
    passes through the running sum.
    """
    sliced = rows.withColumn("slice_no", slice_no)
    counts = sliced.groupBy(*keys, "slice_no").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*keys).orderBy("slice_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(k).alias(f"{k}_") for k in keys], F.col("slice_no").alias("slice_"),
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset_"))
    same = F.col("slice_no") == F.col("slice_")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"{k}_"))
    place = F.row_number().over(Window.partitionBy(*keys, "slice_no").orderBy(*order))
    return sliced.withColumn("place", place).join(offsets, same).select(
        *rows.columns, (F.col("offset_") + F.col("place") - 1).alias(into))


def interleave(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` (with ``doc_id`` and ``source``) plus ``shard`` and ``slot``, gapless from 0 in each shard."""
    given = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")])
    rows = rows.select("doc_id", "source", given.alias("given"))
    total = rows.count()
    slices = max(1, -(-total // SLICE_ROWS))
    mixed = rows.withColumn("shuffle_key", F.xxhash64(F.lit(seed), "doc_id"))
    by_hash = F.floor((F.shiftrightunsigned("shuffle_key", 11) / F.lit(float(1 << 53))) * slices)
    signless = [F.shiftrightunsigned("shuffle_key", 11), F.col("shuffle_key"), F.col("doc_id")]
    ranked = _positions(mixed, ["source"], by_hash, signless, "rank_in_source")
    sizes = rows.groupBy(F.col("source").alias("source_")).agg(F.count(F.lit(1)).alias("source_rows"))
    fraction = (F.col("rank_in_source") + 0.5) / F.col("source_rows")
    spread = ranked.join(sizes, F.col("source").eqNullSafe(F.col("source_"))).withColumn("fraction", fraction)
    placed = _positions(spread, [], F.floor(F.col("fraction") * slices),
                        [F.col("fraction"), F.col("source"), *signless], "position")
    shard = F.expr(f"int(position * {shards} div {max(total, 1)})")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("position") - first).select(
        "given.*", "shard", "slot")


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
