"""Reports of the micro-batches of streaming queries, however many there are.

A query object remembers only its latest batches.  A listener gets every
report, so :func:`run_to_end` returns one for each batch of a run.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQueryListener

REPORT = ("batch_id long, input_rows long, dropped_rows long, state_rows long, newest_event timestamp, "
          "watermark timestamp")
TIME = "%Y-%m-%dT%H:%M:%S.%fZ"


def report(progress: dict) -> dict:
    """The figures of one batch: rows read, rows dropped as late, rows in state, newest event time, watermark."""
    operators = progress.get("stateOperators", [])
    event = progress.get("eventTime", {})
    return {"batch_id": progress["batchId"], "input_rows": progress.get("numInputRows", 0),
            "dropped_rows": sum(o.get("numRowsDroppedByWatermark", 0) for o in operators),
            "state_rows": sum(o.get("numRowsTotal", 0) for o in operators),
            "newest_event": event.get("max"), "watermark": event.get("watermark")}


class BatchReports(StreamingQueryListener):
    """Collects the reports of the query called ``name``, and passes each on to ``keep`` if given."""

    def __init__(self, name: str, keep: Callable[[dict], None] | None = None):
        self.name, self.keep = name, keep
        self.reports: list[dict] = []
        self.run_id = None
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run_id = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.name == self.name:
            found = report(json.loads(event.progress.json))
            self.reports.append(found)
            if self.keep:
                self.keep(found)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run_id:
            self.ended.set()


def run_to_end(spark: SparkSession, writer: DataStreamWriter) -> list[dict]:
    """Run a streaming query over all that its sources hold now; returns one report per micro-batch."""
    reports = BatchReports(f"run-{uuid4().hex}")
    spark.streams.addListener(reports)
    try:
        writer.queryName(reports.name).trigger(availableNow=True).start().awaitTermination()
        # Reports arrive on their own thread; the last event of a query says that all are there.
        if not reports.ended.wait(60):
            raise TimeoutError("the reports of a finished streaming query did not arrive")
    finally:
        spark.streams.removeListener(reports)
    return reports.reports
