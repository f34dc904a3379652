"""Fetching boards, publishing messages and storing fused rows through the external connectors.

Offline (no broker, no store, no network) the broker topic and the store
table are Parquet folders under the run folder, and the HTTP base URL comes
from the ``quaywatch.api.base_url`` setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaywatch.operators import ingest
from quaywatch.session import run_folder
from quaywatch.sources.connectors import StoreSettings, publish, read_store, store_writer
from quaywatch.sources.http import fetch, http_transport
from quaywatch.sources.tables import read_table, table_path
from quaywatch.streaming import fusion
from quaywatch.streaming.replay import read_log_stream

BASE_URL_CONF = "quaywatch.api.base_url"
# Without a configured API the requests go to a local closed port and fail fast.
OFFLINE_BASE_URL = "http://127.0.0.1:9"
FETCH_TIMEOUT_S = 30.0


def fetch_boards(spark: SparkSession, folder: str, base_url: str | None = None) -> DataFrame:
    """Fetch both boards of every station in the current lists, with a 30 s limit per request.

    The fetched rows are written once to the run folder and read back, so
    later use never repeats the HTTP requests.
    """
    url = base_url or spark.conf.get(BASE_URL_CONF, OFFLINE_BASE_URL)
    requests = ingest.poll_requests(read_table(spark, folder, "poll_stations"))
    fetched = fetch(requests, http_transport(url, FETCH_TIMEOUT_S))
    path = run_folder(spark, "fetched")
    fetched.write.parquet(path)
    return spark.read.parquet(path)


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the good fetched boards of complete pairs, keyed by direction, to the liveboard topic."""
    topic = run_folder(spark, "topic-liveboard")
    chosen = ingest.publishable(read_table(spark, folder, "poll_responses"))
    publish(ingest.log_messages(chosen), folder=topic)
    return spark.read.parquet(topic)


def store_to_wide_column_table(spark: SparkSession, folder: str, settings: StoreSettings | None = None) -> DataFrame:
    """Stream the log's fused rows into the store table keyed by (timestamp, id, vehicle) and read it back.

    ``settings`` name the wide-column store; without them the table is a folder.
    """
    base = run_folder(spark, "store")
    sink = fusion.LiveboardSink(spark, base, settings and store_writer(settings))
    fusion.drain_fusion(read_log_stream(spark, table_path(folder, "board_messages")), sink, f"{base}/checkpoint")
    if settings:
        return read_store(spark, settings)
    return sink.table_with(fusion.waiting_rows(spark, f"{base}/checkpoint"))
