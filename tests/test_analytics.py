"""Reports without reference SQL, checked against brute-force computations on collected inputs."""

from collections import Counter, defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaywatch.operators import calls as C
from quaywatch.operators.boards import board_entries
from quaywatch.plans import boards, calls, network
from quaywatch.sources.tables import read_log


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _edges(spark, folder):
    e = board_entries(read_log(spark, folder)).select("station_id", "far_id").collect()
    adj = defaultdict(set)
    for a, b in e:
        if a is not None and b is not None and a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


def test_components_match_union_find(spark, folder):
    adj = _edges(spark, folder)
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, todo = {start}, [start]
        while todo:
            for n in adj[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        for n in seen:
            comp[n] = (min(seen), len(seen))
    got = {r.station_id: (r.component, r.size) for r in network.network_components(spark, folder).collect()}
    assert got == comp


def test_hops_match_breadth_first_search(spark, folder):
    adj = _edges(spark, folder)
    hub = network.HUB_STATION
    dist, todo = {hub: 0}, deque([hub])
    while todo:
        n = todo.popleft()
        for m in adj[n]:
            if m not in dist:
                dist[m] = dist[n] + 1
                todo.append(m)
    got = {r.station_id: r.hops for r in network.hops_from_hub(spark, folder).collect()}
    assert got == (dist if hub in adj else {})


def test_pagerank_matches_power_iteration(spark, folder):
    c = C.train_calls(board_entries(read_log(spark, folder))).where(F.col("far_id").isNotNull()).collect()
    w = Counter()
    for r in c:
        s, d = (r.far_id, r.station_id) if r.direction == "arrival" else (r.station_id, r.far_id)
        if s != d:
            w[(s, d)] += 1
    nodes = sorted({n for e in w for n in e})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (s, d), k in w.items():
        m[ix[d], ix[s]] += k
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
        if np.abs(nxt - r).sum() < 1e-14:
            break
        r = nxt
    got = {row.station_id: row.rank for row in network.station_pagerank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - r[ix[k]]) for k in nodes) < 1e-8


def test_heavy_hitters_are_exact(spark, folder):
    vehicles = [r.vehicle for r in board_entries(read_log(spark, folder)).select("vehicle").collect()
                if r.vehicle is not None]
    counts = Counter(vehicles)
    want = {v: k for v, k in counts.items() if k >= 0.001 * len(vehicles)}
    got = {r.vehicle: r["count"] for r in boards.heavy_hitter_vehicles(spark, folder).collect()}
    assert got == want


def test_quantiles_within_rank_bounds(spark, folder):
    c = C.train_calls(board_entries(read_log(spark, folder))).where(F.col("final_delay").isNotNull())
    groups = defaultdict(list)
    for r in c.select("station_id", "direction", "final_delay").collect():
        groups[(r.station_id, r.direction)].append(r.final_delay)
    for r in calls.approx_delay_quantiles(spark, folder).collect():
        vals = sorted(groups[(r.station_id, r.direction)])
        n = len(vals)
        assert r.calls == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_distinct_vehicle_estimates_within_five_percent(spark, folder):
    e = board_entries(read_log(spark, folder)).where(
        F.col("station_id").isNotNull() & F.col("vehicle").isNotNull() & F.col("poll_time").isNotNull())
    exact = {(r.station_id, r.day): r.n for r in e.groupBy("station_id", F.to_date("poll_time").alias("day"))
             .agg(F.count_distinct("vehicle").alias("n")).collect()}
    for r in boards.approx_distinct_vehicles(spark, folder).collect():
        assert abs(r.vehicles - exact[(r.station_id, r.day)]) <= 0.05 * exact[(r.station_id, r.day)]


def test_sample_is_within_bounds_and_real(spark, data_root):
    folder = f"{data_root}/sf0.1"
    s = boards.sampled_messages(spark, folder)
    got = Counter(r.stratum for r in s.collect())
    assert s.select("partition", "offset").distinct().count() == s.count()
    sizes = Counter(
        (r.id if r.id is not None and r.obj else "unparsed") for r in
        boards.parse_documents(read_log(spark, folder), keep=("partition", "offset")).select(
            F.col("doc.stationinfo.id").alias("id"), F.col("doc").isNotNull().alias("obj")).collect())
    for stratum, n in sizes.items():
        assert abs(got.get(stratum, 0) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1
    assert s.join(read_log(spark, folder), ["partition", "offset", "key", "value", "timestamp"], "left_anti").count() == 0


def test_transfer_connections_window(spark, data_root):
    rows = calls.transfer_connections(spark, f"{data_root}/sf0.001").collect()
    assert rows and all(120 <= r.slack_s <= 900 and r.arr_vehicle != r.dep_vehicle for r in rows)
