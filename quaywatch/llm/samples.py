"""Bounded samples of texts that do not depend on how a table is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_texts(rows: DataFrame, key: str, size: int) -> DataFrame:
    """``(key, text)``: about ``size`` different texts for each value of ``key``, or all if it has fewer.

    A text is chosen by its hash, so neither the order of the rows nor copies of a text matter.
    """
    known = rows.where(F.col("text").isNotNull() & F.col(key).isNotNull()).select(key, "text", F.xxhash64("text").alias("number"))
    counts = known.groupBy(F.col(key).alias("of")).agg(F.approx_count_distinct("number", 0.02).alias("texts"))
    place = F.shiftrightunsigned("number", 12) / F.lit(float(1 << 52))
    chosen = known.join(F.broadcast(counts), F.col(key) == F.col("of")).where(
        (F.col("texts") <= size) | (place < F.lit(float(size)) / F.col("texts")))
    return chosen.dropDuplicates([key, "number"]).select(key, "text")
