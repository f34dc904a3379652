"""Graph algorithms on DataFrames: connected components, breadth-first hops, PageRank.

The graphs here are station networks derived from the boards: nodes are
station ids, edges link a polled station with the far stations its trains
come from or go to.  Each algorithm iterates joins and aggregations until a
fixed point; every iteration's result is written to a run folder under the session's
checkpoint folder and read back, which bounds the plan's lineage and lets a
job survive the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.session import materialize


def undirected_edges(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct edges in both orientations (``src``, ``dst``), self-loops dropped."""
    e = pairs.select(F.col(a).alias("src"), F.col(b).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df, "graph-round")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` with component = smallest node id of the connected part.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label; rounds repeat until no label changes.
    """
    edges = _cut(edges)
    labels = _cut(edges.select(F.col("src").alias("node")).distinct().withColumn("comp", F.col("node")))
    while True:
        nb = (edges.join(labels, edges["dst"] == labels["node"])
              .groupBy(edges["src"].alias("node")).agg(F.min("comp").alias("nb_comp")))
        step = (labels.join(nb, "node", "left")
                .select("node", F.least("comp", F.coalesce("nb_comp", "comp")).alias("comp")))
        hop = step.alias("s").join(step.alias("p"), F.col("s.comp") == F.col("p.node"), "left").select(
            F.col("s.node").alias("node"), F.least(F.col("s.comp"), F.coalesce(F.col("p.comp"), F.col("s.comp"))).alias("comp"))
        new = _cut(hop)
        changed = (new.join(labels.withColumnRenamed("comp", "old"), "node")
                   .where(F.col("comp") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels


def bfs_hops(edges: DataFrame, source: str) -> DataFrame:
    """``(node, hops)``: fewest edges from ``source`` to every reachable node."""
    edges = _cut(edges)
    visited = _cut(edges.where(F.col("src") == source).select(F.col("src").alias("node")).distinct()
                   .withColumn("hops", F.lit(0)))
    frontier = visited
    depth = 0
    while True:
        depth += 1
        nxt = (frontier.join(edges, frontier["node"] == edges["src"]).select(F.col("dst").alias("node"))
               .distinct().join(visited, "node", "left_anti").withColumn("hops", F.lit(depth)))
        nxt = _cut(nxt)
        if nxt.limit(1).count() == 0:
            return visited
        visited = _cut(visited.unionByName(nxt))
        frontier = nxt


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000,
             check_every: int = 5) -> DataFrame:
    """``(node, rank)``: weighted PageRank at its fixed point, ranks summing to 1.

    ``edges`` has ``src``, ``dst``, ``weight``; transitions are proportional
    to weight, and the mass of nodes without out-edges is spread evenly over
    all nodes.  Iterates until the L1 change falls below ``tol``
    and raises an error if that takes more than ``max_iter`` rounds.  Each
    round's ranks are written to the checkpoint folder and read back (the
    new ranks refer to the old ones more than once, so an uncut plan would
    grow geometrically); the dangling mass is a scalar subquery of the same
    job, and the change is measured every ``check_every`` rounds.
    """
    edges = edges.where(F.col("src") != F.col("dst"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    trans = _cut(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")))
    nodes = _cut(edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
                 .distinct().join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
                                  "node", "left"))
    n = nodes.count()
    ranks = _cut(nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")))
    for i in range(1, max_iter + 1):
        dangling = F.coalesce(ranks.where(F.col("has_out").isNull()).agg(F.sum("rank")).scalar(), F.lit(0.0))
        flow = (trans.join(ranks, trans["src"] == ranks["node"])
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        new = _cut(ranks.join(flow, "node", "left").select(
            "node", "has_out",
            (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / n))
            .alias("rank"),
            F.col("rank").alias("_old")))
        ranks = new.drop("_old")
        if i % check_every == 0 and new.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0] < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} rounds")
