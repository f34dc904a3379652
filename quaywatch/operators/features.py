"""Feature tables for learning tasks on departures.

A departure call's label is its final delay; its features are what the
board showed ``lead_seconds`` before the scheduled time (the delay of the
latest such snapshot), the station, the vehicle type and the scheduled UTC
hour.  Calls are split by scheduled hour: even hours since the epoch train,
odd hours are predicted, so no hour contributes to both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywatch.operators.calls import CALL_KEY, call_entries, snapshot_order

LEAD_SECONDS = 1800


def departure_features(entries: DataFrame, lead_seconds: int = LEAD_SECONDS) -> DataFrame:
    """Departure calls with a final delay and an early delay, with features, label and split flag.

    One aggregation per call computes the final delay, the early delay and
    the latest vehicle type together.
    """
    order = snapshot_order()
    early = F.col("poll_time") <= F.col("sched_time") - F.expr(f"INTERVAL {lead_seconds} SECONDS")
    deps = call_entries(entries.where(F.col("direction") == "departure"))
    j = (deps.groupBy(*CALL_KEY)
         .agg(F.max_by("delay", F.when(F.col("delay").isNotNull(), order)).alias("final_delay"),
              F.max_by("delay", F.when(F.col("delay").isNotNull() & early, order)).alias("early_delay"),
              F.max_by("vehicle_type", order).alias("vehicle_type"))
         .where(F.col("final_delay").isNotNull() & F.col("early_delay").isNotNull()))
    hour_index = F.floor(F.unix_seconds("sched_time") / F.lit(3600))
    return j.select(
        "station_id", "vehicle", "sched_time",
        F.col("early_delay").cast("double").alias("early_delay"),
        F.coalesce(F.col("vehicle_type"), F.lit("")).alias("vehicle_type"),
        F.pmod(hour_index, F.lit(24)).cast("double").alias("hour"),
        F.col("final_delay").cast("double").alias("final_delay"),
        (F.pmod(hour_index, F.lit(2)) == 0).alias("is_train"),
    )
