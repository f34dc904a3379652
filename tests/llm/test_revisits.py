"""Revisits against a plain search through each address's earlier responses."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from quaywatch.llm import revisits

SCHEMA = "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, payload_digest string, page string"


def test_latest_earlier_response(spark):
    rng, start = random.Random(3), datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(600):
        status, version = rng.choice([200, 304, 304, 404]), rng.randrange(2)
        headers = {"ETag": f'W/"{version}"', "Date": str(i), "Content-Length": "9"} if rng.random() < .9 else None
        at = start + timedelta(minutes=30 * rng.randrange(200)) if rng.random() < .97 else None
        rows.append((i, f"http://Site.example/{rng.randrange(5)}{rng.choice(['', '/', '#top'])}", at, status, headers, f"d{i}", "x"))
    got = {r["record_id"]: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    page = lambda r: r[1].lower().split("#")[0].rstrip("/")
    assert len(got) == sum(r[3] == 304 for r in rows)
    for i, r in got.items():
        mine = rows[i]
        earlier = [x for x in rows if mine[2] and x[2] and x[3] == 200 and page(x) == page(mine) and x[2] < mine[2]]
        base = max(earlier, key=lambda x: (x[2], x[0]), default=None)
        same = base and (not mine[4] or (base[4] or {}).get("ETag") == mine[4]["ETag"])
        assert r["outcome"] == ("missing" if not base else "resolved" if same else "changed")
        assert r["response_id"] == (base[0] if same else None)
        if same and mine[4]:
            assert r["headers"] == {"etag": mine[4]["ETag"], "date": str(i), "content-length": "9"}


def test_canonical_urls_and_empty_table(spark):
    urls = ["HTTP://A.example:80/x/?b=2&utm_source=q&a=1#f", "https://a.example", "https://a.example/", None, "odd"]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(revisits.canonical_url(F.col("url"))).collect()]
    assert got == ["http://a.example/x?a=1&b=2", "https://a.example", "https://a.example", None, "odd"]
    assert revisits.resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
