"""Streaming runs: flushed stream equals batch, restart loses and repeats nothing, late data is dropped."""

from pyspark.sql import functions as F

from quaywatch.functions.schemas import TABLE_COLUMNS
from quaywatch.operators.boards import board_entries
from quaywatch.plans import liveboard
from quaywatch.streaming import aggregates, fusion
from quaywatch.plans import boards
from tests.builders import T0, board, log_frame, train, write_folder
from quaywatch.session import run_folder
from quaywatch.streaming.progress import run_to_end

FIXED = [c for c in TABLE_COLUMNS if c not in ("loaded_at", "loaded_at_df")]


def rows(df):
    return sorted((tuple(r) for r in df.select(FIXED).collect()), key=repr)


def test_stream_equals_batch_on_dirty_log(spark, data_root):
    folder = f"{data_root}/odd"
    streamed = fusion.liveboard_stream(spark, folder)
    batch = liveboard.liveboard_table(spark, folder)
    assert rows(streamed) == rows(batch)


def test_restart_matches_uninterrupted_run(spark, data_root):
    folder = f"{data_root}/odd"
    assert rows(fusion.liveboard_stream_restart(spark, folder)) == rows(fusion.liveboard_stream(spark, folder))


def test_unmatched_rows_are_present_at_the_end(spark):
    docs = [board("arrival", T0 + 5, "ST1", [train("IC1", "3")]), board("departure", T0 + 7, "ST1", [train("IC9", "3")])]
    folder = write_folder(spark, log_frame(spark, docs), run_folder(spark, "tail"))
    table = fusion.liveboard_replay(spark, folder)
    got = sorted((r.vehicle, r.timearr is not None, r.timedep is not None) for r in table.collect())
    assert got == [("IC1", True, False), ("IC9", False, True)]


def test_every_batch_is_reported(spark):
    folder = run_folder(spark, "many")
    spark.range(150).repartitionByRange(150, "id").write.parquet(folder)
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(folder)
    query = stream.writeStream.format("noop").option("checkpointLocation", run_folder(spark, "many-checkpoint"))
    reports = run_to_end(spark, query)
    assert [r["batch_id"] for r in reports] == list(range(150)) and sum(r["input_rows"] for r in reports) == 150


def test_outage_alerts_come_once_and_before_the_board_returns(spark):
    def outage(minutes, last_minute):
        # ST2 keeps the clock going; ST1 is polled in the given minutes.
        polls = sorted([(m, "ST1") for m in minutes] + [(m, "ST2") for m in range(last_minute + 1)])
        docs = [board("arrival", T0 + 60 * m + 5, s, []) for m, s in polls]
        folder = write_folder(spark, log_frame(spark, docs, published=[T0 + 60 * m + 6 for m, _ in polls]), run_folder(spark, "outage"))
        alerts = aggregates.station_outage_alerts(spark, folder).where("station_id = 'ST1'").collect()
        return sorted((int(a.last_seen.timestamp() - alerts[0].last_seen.timestamp()) // 60, (a.alert_at - a.last_seen).seconds // 60)
                      for a in sorted(alerts, key=lambda a: a.last_seen))
    assert outage([0, 1, 2, 5, 9, 20], 30) == [(0, 4), (4, 4), (15, 4)]
    assert outage([0, 1], 4) == []
    assert outage([0, 1], 5) == [(0, 4)]


def test_window_monitors_match_batch_counts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    windows = aggregates.stream_window_delay(spark, folder)
    entries = board_entries(liveboard.read_log(spark, folder)).where(F.col("station_id").isNotNull())
    assert windows.agg(F.sum("entries")).first()[0] == entries.count()
    health = aggregates.stream_poll_health(spark, folder)
    cover = boards.poll_coverage_hourly(spark, folder)
    assert health.agg(F.sum("boards")).first()[0] == cover.agg(F.sum("messages")).first()[0]


def test_train_status_stream_equals_batch(spark, data_root):
    folder = f"{data_root}/sf0.001"
    cols = ["vehicle", "poll_time", "station_id", "direction", "sched_time", "delay", "platform"]
    streamed = sorted(map(tuple, aggregates.stream_train_status(spark, folder).select(cols).collect()), key=repr)
    batch = sorted(map(tuple, boards.train_status_current(spark, folder).select(cols).collect()), key=repr)
    assert streamed == batch


def test_dedup_keeps_first_copy_within_horizon(spark):
    doc = board("arrival", T0 + 5, "ST1", [train("IC1", "3")])
    other = board("arrival", T0 + 65, "ST1", [train("IC1", "3")])
    values = [doc, doc, other, doc]
    published = [T0 + 10, T0 + 20, T0 + 30, T0 + 10 + 1200]
    folder = write_folder(spark, log_frame(spark, values, keys=["arrival"] * 4, published=published),
                          run_folder(spark, "dedup"))
    kept = sorted(r.offset for r in aggregates.stream_dedup_messages(spark, folder).collect())
    assert kept == [0, 2, 3]


def test_dedup_tells_contents_of_one_group_apart(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "DEDUP_GROUPS", 1)
    docs = [board("arrival", T0 + 5, f"ST{i % 3}", [train("IC1", "3")]) for i in range(9)] + [None, None]
    log = log_frame(spark, docs, keys=["arrival"] * 11, published=[T0 + 300 * i for i in range(9)] + [T0, T0 + 601])
    folder = write_folder(spark, log, run_folder(spark, "dedup-groups"))
    assert sorted(r.offset for r in aggregates.stream_dedup_messages(spark, folder).collect()) == list(range(11))
    near = log.withColumn("timestamp", F.timestamp_seconds(F.lit(T0) + F.col("offset")))
    folder = write_folder(spark, near, run_folder(spark, "dedup-near"))
    assert sorted(r.offset for r in aggregates.stream_dedup_messages(spark, folder).collect()) == [0, 1, 2, 9]


def test_fusion_parses_documents_once_for_both_sides(spark):
    docs = [board(d, T0 + 5, "ST1", [train("IC1", "3")]) for d in ("arrival", "departure")]
    fused = fusion.stream_fusion(log_frame(spark, docs))
    assert len(fused.collect()) == 1
    assert "ReusedExchange" in fused._jdf.queryExecution().executedPlan().toString()
