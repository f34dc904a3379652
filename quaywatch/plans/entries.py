"""Typed tables of the message log: entries by UTC poll date, and message headers.

Reports read these tables, so the JSON documents are parsed once and not for
every report.  :func:`store_entries` is the daily job; :func:`read_entries`
and :func:`read_headers` store what a log holds when it is first asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.functions.time import utc_date
from quaywatch.operators.boards import ENTRY_COLUMNS, board_entries, board_headers
from quaywatch.session import derived_folder
from quaywatch.sources.tables import read_log, table_path


def store_entries(log: DataFrame, path: str, day: dt.date | None = None) -> None:
    """Store the entries polled on ``day``, or on every day of the log, whenever they were published.

    A day's run replaces that day and leaves the others as they are.  Entries
    without a poll time have a partition of their own, which a run over all days writes.
    """
    entries = board_entries(log).withColumn("poll_date", utc_date("poll_time"))
    if day is not None:
        entries = entries.where(F.col("poll_date") == F.lit(day))
    (entries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("poll_date").parquet(path))


def stored_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The typed entries of the log in ``folder`` as stored, with ``poll_date`` for pruning."""
    log = read_log(spark, folder)
    path = derived_folder(spark, table_path(folder, "board_messages"), "entries", lambda out: store_entries(log, out))
    schema = board_entries(log).withColumn("poll_date", utc_date("poll_time")).schema
    return spark.read.schema(schema).parquet(path)


def read_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per train per board snapshot, read from the stored entries."""
    return stored_entries(spark, folder).drop("poll_date")


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message that is a JSON object, read from the stored headers."""
    headers = board_headers(read_log(spark, folder))
    path = derived_folder(spark, table_path(folder, "board_messages"), "headers", headers.write.parquet)
    return spark.read.schema(headers.schema).parquet(path)


def entries_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored entries table, read back whole."""
    return stored_entries(spark, folder).select(*ENTRY_COLUMNS, "published", "poll_date")
