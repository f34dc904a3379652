"""The message log as a stream, and closing boards that end the windows of a finite log.

Spark's file source reads the log where it lies, new files as they come.  After
a finite log, open windows and sessions still wait for later events.  A pair of
boards of a helper station, polled after all others, can then be added through
a second folder; it moves the watermark past every window, and its own rows are
taken out of the results by their station id.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.functions.schemas import LOG_SCHEMA

CLOSING_STATION = "\u0000closing"


def read_log_stream(spark: SparkSession, path: str, max_bytes: int | None = None) -> DataFrame:
    """Log records of a Parquet file or folder as a stream.

    A micro-batch takes all new files, or about ``max_bytes`` of them.  Limit
    it only where files come in publish order; else a batch of newer files would
    make the boards of older ones late.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")  # the file source takes single files only by a pattern


def closing_boards(spark: SparkSession, poll_epoch: int) -> DataFrame:
    """An arrival and a departure board of the helper station, one train each, polled at ``poll_epoch``."""
    rows = []
    for i, d in enumerate(("arrival", "departure")):
        doc = {"timestamp": str(poll_epoch), "stationinfo": {"id": CLOSING_STATION, "name": CLOSING_STATION},
               d + "s": {d: [{"vehicle": CLOSING_STATION, "platform": "0", "time": str(poll_epoch),
                              "stationinfo": {"id": CLOSING_STATION}}]}}
        rows.append((d.encode(), json.dumps(doc).encode(), "closing", -1, i, poll_epoch, 0))
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "epoch bigint, timestampType int")
    return df.select("key", "value", "topic", "partition", "offset",
                     F.timestamp_seconds("epoch").alias("timestamp"), "timestampType")


def without_closing(df: DataFrame, column: str) -> DataFrame:
    """Rows not produced by the closing boards."""
    return df.where(F.col(column).isNull() | (F.col(column) != CLOSING_STATION))
