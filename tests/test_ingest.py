"""Polling side: request fan-out, fetch with an injected transport, the complete-pair gate."""

import datetime as dt
from quaywatch.sources.http import fetch

T = dt.datetime(2024, 3, 4)


def fake_transport(endpoint):
    # Made-up responses for the test: one station times out, one returns a broken body.
    if "id=BAD" in endpoint:
        return None, None, "TimeoutError: timed out"
    if "id=HALF" in endpoint and "departure" in endpoint:
        return 200, '{"timestamp": "1"', None
    return 200, '{"timestamp": "1", "stationinfo": {"id": "x"}}', None


def test_fetch_records_status_body_and_error(spark):
    req = spark.createDataFrame([("OK", "arrival", "?id=OK&arrdep=arrival"), ("BAD", "arrival", "?id=BAD&arrdep=arrival")],
                                "station_id string, direction string, endpoint string")
    got = {r.station_id: r for r in fetch(req, fake_transport, parallelism=2).collect()}
    assert got["OK"].status == 200 and got["OK"].error is None and got["OK"].elapsed_ms >= 0
    assert got["BAD"].status is None and got["BAD"].error.startswith("TimeoutError")
