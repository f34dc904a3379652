"""Readers for the input tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quaywatch.functions.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    Tables with a declared schema are read with it (no inference, no schema
    merge); columns are matched by name, so file column order does not matter.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The board message log (Kafka record layout)."""
    return read_table(spark, folder, "board_messages")


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The append-only liveboard landing."""
    return read_table(spark, folder, "liveboard_rows")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet folder that a job writes as it goes on; no rows before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
