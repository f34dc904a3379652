"""Stored entries and the reports and audits built on them, with expected rows written by hand."""

import datetime as dt

from pyspark.sql import functions as F

from quaywatch.functions.schemas import FIXED_COLUMNS, LANDING_SCHEMA
from quaywatch.operators.table import KeyedTable
from quaywatch.plans import audit, boards, calls, entries, landing, liveboard, network
from quaywatch.session import run_folder
from tests.builders import T0, board, log_frame, train, write_folder

DAY = 86_400


def at(second: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(second, dt.timezone.utc).replace(tzinfo=None)


def folder_of(spark, docs, **kwargs) -> str:
    return write_folder(spark, log_frame(spark, docs, **kwargs), run_folder(spark, "reports"))


def test_a_days_run_replaces_that_day_only(spark, tmp_path):
    out = str(tmp_path / "entries")
    docs = [board("arrival", T0 + d * DAY, "ST1", [train("IC1", "1")]) for d in range(2)]
    docs.append({k: v for k, v in board("arrival", T0, "ST1", [train("IC1", "1")]).items() if k != "timestamp"})
    entries.store_entries(log_frame(spark, docs), out)
    files = {p.name for p in (tmp_path / "entries" / "poll_date=2024-01-01").glob("*.parquet")}
    # A message about the second day that was published later.
    entries.store_entries(log_frame(spark, [*docs, docs[1]]), out, dt.date(2024, 1, 2))
    counts = {r[0]: r[1] for r in spark.read.parquet(out).groupBy("poll_date").count().collect()}
    assert counts == {dt.date(2024, 1, 1): 1, dt.date(2024, 1, 2): 2, None: 1}
    assert files == {p.name for p in (tmp_path / "entries" / "poll_date=2024-01-01").glob("*.parquet")}


def test_reports_parse_no_json_and_see_new_messages(spark):
    folder = folder_of(spark, [board("arrival", T0, "ST1", [train("IC1", "1")])])
    report = calls.train_calls(spark, folder)
    assert "from_json" not in report._jdf.queryExecution().executedPlan().toString()
    assert report.count() == 1
    log_frame(spark, [board("arrival", T0 + 60, "ST1", [train("IC2", "1")])]).write.mode("append").parquet(f"{folder}/board_messages.parquet")
    assert calls.train_calls(spark, folder).count() == 2
    assert "from_json" not in boards.poll_gaps(spark, folder)._jdf.queryExecution().executedPlan().toString()


def landed(spark, rows) -> str:
    """A landing from (second, vehicle, platform)."""
    some = spark.createDataFrame([(at(T0 + s), v, p) for s, v, p in rows], "timestamp timestamp, vehicle string, platform string")
    none = {f.name: F.lit(None).cast(f.dataType) for f in LANDING_SCHEMA.fields if f.name not in some.columns}
    folder = run_folder(spark, "landed")
    (some.withColumns(none | {"id": F.lit("ST1"), "batch_id": F.lit(0).cast("long"), "loaded_at": F.col("timestamp")})
     .select(*LANDING_SCHEMA.fieldNames()).write.parquet(f"{folder}/liveboard_rows.parquet"))
    return folder


def test_a_change_undone_gives_three_spells(spark):
    folder = landed(spark, [(0, "IC1", "1"), (60, "IC1", "1"), (60, "IC1", "1"), (300, "IC1", "1"), (360, "IC1", None),
                            (420, "IC1", None), (480, "IC1", "1"), (0, "IC2", "1")])
    got = sorted((r.vehicle, r.valid_from, r.valid_to, r.polls, r.platform) for r in landing.liveboard_history(spark, folder).collect())
    assert got == [("IC1", at(T0), at(T0 + 300), 3, "1"), ("IC1", at(T0 + 360), at(T0 + 420), 2, None),
                   ("IC1", at(T0 + 480), at(T0 + 480), 1, "1"), ("IC2", at(T0), at(T0), 1, "1")]


def test_day_query_reads_one_partition_and_writes_nothing(spark):
    folder = landed(spark, [(0, "IC1", "1"), (DAY, "IC1", "1"), (DAY, "IC2", "1")])
    assert landing.liveboard_day_scan(spark, folder, dt.date(2024, 1, 2)).count() == 2
    stored = set(landing.liveboard_day_scan(spark, folder).inputFiles())
    again = landing.liveboard_day_scan(spark, folder, dt.date(2024, 1, 1))
    assert again.count() == 1 and set(again.inputFiles()) == stored
    assert "PartitionFilters: [isnotnull(poll_date" in again._jdf.queryExecution().executedPlan().toString()
    assert landing.liveboard_day_scan(spark, folder, dt.date(2030, 1, 1)).count() == 0


def test_audit_finds_lost_changed_and_extra_rows(spark, tmp_path):
    docs = [board("arrival", T0 + s, st, [train("IC1", "1"), train("IC2", None)]) for s, st in ((5, "ST1"), (65, "ST1"), (3700, "ST1"), (5, "ST2"))]
    folder = folder_of(spark, docs)
    none = {c: F.lit(None).cast("timestamp") for c in ("polled_at_arr", "polled_at_dep")}
    good = liveboard.liveboard_table(spark, folder).withColumns(none | {"batch_id": F.lit(1).cast("long")})
    first = (F.col("id") == "ST1") & (F.unix_seconds("timestamp") == T0 + 5)
    planted = good.where(~(first & (F.col("vehicle") == "IC2")))                                               # lost
    planted = planted.withColumn("platform", F.when(first & (F.col("vehicle") == "IC1"), "7").otherwise(F.col("platform")))  # changed
    extra = good.where(first & (F.col("vehicle") == "IC1")).withColumn("vehicle", F.lit("IC9"))
    planted.unionByName(extra).select(*LANDING_SCHEMA.fieldNames()).write.parquet(f"{folder}/liveboard_rows.parquet")
    got = {(r.id, r.hour): tuple(r)[2:] for r in audit.store_audit(spark, folder, str(tmp_path / "keys")).collect()}
    assert got == {("ST1", at(T0)): (4, 4, 1, 1, 1), ("ST1", at(T0 + 3600)): (2, 2, 0, 0, 0), ("ST2", at(T0)): (2, 2, 0, 0, 0)}
    kinds = sorted((r.kind, r.vehicle) for r in spark.read.parquet(str(tmp_path / "keys")).collect())
    assert kinds == [("different", "IC1"), ("extra", "IC9"), ("missing", "IC2")]


def test_repair_turns_the_early_table_into_the_full_one(spark, tmp_path):
    # The late arrival board completes the pair: the departure-only row gives way to one under the arrival's poll time.
    docs = [board("departure", T0 + 7, "ST1", [train("IC1", "3")]), board("arrival", T0 + 600, "ST1", [train("IC5", "3")]),
            board("arrival", T0 + 5, "ST1", [train("IC1", "3")])]
    folder = folder_of(spark, docs, published=[T0 + 8, T0 + 601, T0 + 700])
    early = folder_of(spark, docs[:2], published=[T0 + 8, T0 + 601])

    def fixed(df):
        return sorted(map(tuple, df.select(*FIXED_COLUMNS).collect()), key=repr)
    stored = KeyedTable(spark, str(tmp_path))
    stored.upsert(liveboard.liveboard_table(spark, early))
    for _ in range(2):
        changes = audit.late_data_repair(spark, folder, stored)
        assert sorted((r.change, r.timestamp) for r in changes.collect()) == [("added", at(T0 + 5)), ("removed", at(T0 + 7))]
        assert fixed(stored.read()) == fixed(liveboard.liveboard_table(spark, folder))
    stored.delete(stored.read())
    assert stored.read().count() == 0


def test_segments_and_shown_delays(spark):
    def call(direction, poll, station, delay, due):
        return board(direction, T0 + poll, station, [train("IC1", "1", delay=str(delay), time_=T0 + due)])
    folder = folder_of(spark, [call("departure", 0, "ST1", 0, 1200), call("departure", 660, "ST1", 60, 1200),
                               call("arrival", 700, "ST2", 180, 3000), call("arrival", 700, "ST3", 0, 3000 + DAY)])
    assert [tuple(r) for r in calls.segment_delays(spark, folder).collect()] == [("ST1", "ST2", 1, 1800.0, 120.0, 1)]
    shown = {tuple(r)[:3]: tuple(r)[3:] for r in calls.shown_delay_accuracy(spark, folder).where("station_id = 'ST1'").collect()}
    assert shown == {("ST1", "departure", 20): (1, 60.0, 60.0), ("ST1", "departure", 0): (1, 0.0, 0.0)}


def test_incidents_join_neighbours_in_space_and_time(spark):
    def slot(station, due, far, delay="600"):
        return board("departure", T0, station, [train(f"IC{due}-{k}", "1", delay=delay, time_=T0 + due + k, far=far) for k in range(3)])
    folder = folder_of(spark, [slot("ST1", 0, "ST2"), slot("ST2", 900, "ST8"), slot("ST3", 900, "ST9"), slot("ST1", 3600, "ST2"),
                               slot("ST4", 0, "ST2", delay="0")])
    got = sorted(tuple(r) for r in network.disruption_incidents(spark, folder).collect())
    assert got == [(at(T0), "ST1", at(T0 + 1800), ["ST1", "ST2"], 6, 6, 0), (at(T0 + 900), "ST3", at(T0 + 1800), ["ST3"], 3, 3, 0),
                   (at(T0 + 3600), "ST1", at(T0 + 4500), ["ST1"], 3, 3, 0)]
