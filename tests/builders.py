"""Small hand-built log inputs for tests.  All station, train and delay values are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from quaywatch.functions.schemas import LOG_SCHEMA

T0 = 1704067200  # 2024-01-01 00:00:00 UTC


def board(direction: str, poll: int, station: str, trains: list[dict], **header) -> dict:
    doc = {"timestamp": str(poll),
           "stationinfo": {"locationX": "4.15", "locationY": "50.15", "id": station, "name": f"Station {station}"},
           direction + "s": {direction: trains}}
    doc.update(header)
    return doc


def train(vehicle, platform, delay="0", time_=T0 + 300, far="ST10") -> dict:
    return {"delay": delay, "time": str(time_), "vehicle": vehicle, "platform": platform,
            "stationinfo": {"locationX": "5.10", "locationY": "51.10", "id": far, "name": f"Station {far}"},
            "vehicleinfo": {"type": "IC"}, "canceled": "0", "isExtra": "0", "left": "0"}


def log_frame(spark: SparkSession, values: list, keys: list | None = None, published: list | None = None) -> DataFrame:
    """Log rows from documents (dicts), raw text, raw bytes or None."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            payload = json.dumps(v).encode()
        elif isinstance(v, str):
            payload = v.encode()
        else:
            payload = v
        key = keys[i].encode() if keys and keys[i] is not None else None
        ts = dt.datetime.fromtimestamp(published[i] if published else T0 + 30 + i, dt.timezone.utc)
        rows.append((key, payload, "liveboard", 0, i, ts.replace(tzinfo=None), 0))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def write_folder(spark: SparkSession, log: DataFrame, folder: str) -> str:
    log.coalesce(1).write.mode("overwrite").parquet(f"{folder}/board_messages.parquet")
    return folder
