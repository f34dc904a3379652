"""The rail network as seen on the boards: components, hops from the hub, station importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.operators import graph
from quaywatch.operators.calls import train_calls
from quaywatch.plans.entries import read_entries
from quaywatch.session import materialize

HUB_STATION = "QX.LNR.000000100"


def _board_edges(spark: SparkSession, folder: str) -> DataFrame:
    e = read_entries(spark, folder).select("station_id", "far_id")
    # Collapse repeated sightings before building the graph.
    return graph.undirected_edges(e.distinct(), "station_id", "far_id")


def network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every station of the board graph with its component (smallest member id) and component size."""
    labels = graph.connected_components(_board_edges(spark, folder))
    sizes = labels.groupBy("comp").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "comp").select(F.col("node").alias("station_id"),
                                             F.col("comp").alias("component"), "size")


def hops_from_hub(spark: SparkSession, folder: str, hub: str = HUB_STATION) -> DataFrame:
    """Fewest board-to-board hops from the hub to every reachable station."""
    hops = graph.bfs_hops(_board_edges(spark, folder), hub)
    return hops.select(F.col("node").alias("station_id"), F.col("hops").cast("int"))


def station_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of stations over train flows (origin -> station -> destination), weighted by calls."""
    c = train_calls(read_entries(spark, folder)).where(F.col("far_id").isNotNull())
    src = F.when(F.col("direction") == "arrival", F.col("far_id")).otherwise(F.col("station_id"))
    dst = F.when(F.col("direction") == "arrival", F.col("station_id")).otherwise(F.col("far_id"))
    edges = (c.select(src.alias("src"), dst.alias("dst")).where(F.col("src") != F.col("dst"))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    ranks = graph.pagerank(edges)
    return ranks.select(F.col("node").alias("station_id"), "rank")


QUARTER_S = 900
DISRUPTED_S = 300


def disruption_incidents(spark: SparkSession, folder: str, min_calls: int = 3, min_percent: int = 25) -> DataFrame:
    """When and where service broke down: bad quarter hours of linked stations, joined into incidents.

    A station's quarter hour is bad if at least ``min_calls`` and ``min_percent``
    of its calls were cancelled or ended five minutes late.  Bad ones belong
    together if they are equal or adjacent in time and their stations are the same or
    neighbours in the network.
    """
    quarter = F.floor(F.unix_seconds("sched_time") / QUARTER_S)
    late = F.coalesce(F.col("final_delay") >= DISRUPTED_S, F.lit(False))
    slots = (train_calls(read_entries(spark, folder)).groupBy("station_id", quarter.alias("quarter"))
             .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("was_canceled") | late).alias("disrupted"),
                  F.count_if("was_canceled").alias("canceled")))
    bad = materialize(slots.where((F.col("disrupted") >= min_calls) & (100 * F.col("disrupted") >= min_percent * F.col("calls")))
                      .withColumn("slot", F.concat_ws("|", "quarter", "station_id")), "bad-slots")
    edges = _board_edges(spark, folder)
    reach = bad.select("slot", F.col("station_id").alias("near"), "quarter").unionByName(
        bad.join(edges, F.col("station_id") == F.col("src")).select("slot", F.col("dst").alias("near"), "quarter"))
    reach = reach.select("slot", "near", F.explode(F.array(*[F.col("quarter") + i for i in (-1, 0, 1)])).alias("at"))
    other = bad.select(F.col("slot").alias("other"), F.col("station_id").alias("near"), F.col("quarter").alias("at"))
    links = graph.undirected_edges(reach.join(other, ["near", "at"]), "slot", "other")
    labels = graph.connected_components(links)
    grouped = bad.join(labels, F.col("slot") == F.col("node"), "left").withColumn("incident", F.coalesce("comp", "slot"))
    first = F.min(F.struct("quarter", "station_id"))
    return (grouped.groupBy("incident")
            .agg(first.alias("first"), F.max("quarter").alias("last"), F.sort_array(F.collect_set("station_id")).alias("stations"),
                 *[F.sum(c).alias(c) for c in ("calls", "disrupted", "canceled")])
            .select(F.timestamp_seconds(F.col("first.quarter") * QUARTER_S).alias("started"),
                    F.col("first.station_id").alias("first_station"),
                    F.timestamp_seconds((F.col("last") + 1) * QUARTER_S).alias("ended"),
                    "stations", "calls", "disrupted", "canceled"))
