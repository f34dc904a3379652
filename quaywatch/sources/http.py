"""Board fetching over HTTP inside Spark tasks.

Requests are spread over a bounded number of partitions and fetched with an
Arrow-batched ``mapInPandas``; each request gets a time limit and a failed
fetch becomes a row with its error, never an exception.  The transport is a
plain function of the endpoint, so tests and replays can inject their own.
Fetched results should be written once before use: recomputing the frame
would fetch again.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = ("station_id string, direction string, endpoint string, requested_at timestamp, "
                "status int, elapsed_ms int, body string, error string")

Transport = Callable[[str], tuple]


def http_transport(base_url: str, timeout_s: float = 30.0) -> Transport:
    """GET ``base_url + endpoint``; returns (status, body, error)."""
    def get(endpoint: str):
        try:
            with urllib.request.urlopen(base_url + endpoint, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            try:
                return e.code, e.read().decode("utf-8", "replace"), None
            except Exception as broken:  # the status is known although its page could not be read
                return e.code, None, f"{type(broken).__name__}: {broken}"
        except Exception as e:  # a failed request is data, not a task failure
            return None, None, f"{type(e).__name__}: {e}"
    return get


def _fetcher(transport: Transport):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for station, direction, endpoint in zip(pdf["station_id"], pdf["direction"], pdf["endpoint"]):
                sent = pd.Timestamp.now(tz="UTC")
                t0 = time.monotonic()
                status, body, error = transport(endpoint)
                elapsed = int((time.monotonic() - t0) * 1000)
                out.append((station, direction, endpoint, sent, status, elapsed, body, error))
            yield pd.DataFrame(out, columns=["station_id", "direction", "endpoint", "requested_at", "status",
                                             "elapsed_ms", "body", "error"]).astype(
                {"status": "Int32", "elapsed_ms": "Int32"})
    return run


def fetch(requests: DataFrame, transport: Transport, parallelism: int = 8) -> DataFrame:
    """One result row per request: status (null on failure), elapsed time, body and client error."""
    return (requests.select("station_id", "direction", "endpoint")
            .repartition(parallelism)
            .mapInPandas(_fetcher(transport), FETCH_SCHEMA))
