"""Table semantics: compaction, merge, idempotent writes and day scans."""

import datetime as dt

from pyspark.sql import functions as F

from quaywatch.functions.schemas import TABLE_COLUMNS, TABLE_SCHEMA
from quaywatch.operators import boards, table
from quaywatch.operators.align import co_partition, contenders, join_sides, merge_sides
from quaywatch.plans import landing, liveboard
from quaywatch.sources.tables import read_landing
from quaywatch.session import run_folder
from tests.builders import T0, board, log_frame, train, write_folder


def fixed(df):
    cols = [c for c in TABLE_COLUMNS if c not in ("loaded_at", "loaded_at_df")]
    return sorted((tuple(r) for r in df.select(cols).collect()), key=repr)


def test_compaction_is_idempotent(spark, data_root):
    landed = read_landing(spark, f"{data_root}/odd")
    kept = table.resolve_keys(landed)
    assert kept.count() == kept.select("timestamp", "id", "vehicle").distinct().count()
    assert sorted(map(repr, table.resolve_keys(kept).collect())) == sorted(map(repr, kept.collect()))
    assert fixed(table.compact_landing(landed)) == fixed(kept)


def test_merge_replaces_old_rows_and_is_idempotent(spark, data_root):
    folder = f"{data_root}/odd"
    clock = F.lit("2030-01-01 00:00:00").cast("timestamp")
    new = liveboard.fused_rows(spark, folder, clock)
    old = read_landing(spark, folder)
    merged = table.merge_into(old, new)
    keys = merged.select("timestamp", "id", "vehicle")
    assert merged.count() == keys.distinct().count()
    new_table = table.liveboard_rows(new)
    assert new_table.select(*TABLE_COLUMNS).exceptAll(merged.select(*TABLE_COLUMNS)).count() == 0
    # Merging the same rows again: land the merged table, merge again, nothing changes.
    landed = (merged.withColumn("polled_at_arr", F.col("timestamp")).withColumn("polled_at_dep", F.col("timestamp"))
              .withColumn("batch_id", F.lit(0).cast("bigint")))
    again = table.merge_into(landed, new)
    assert fixed(again) == fixed(merged)


def test_write_table_rerun_is_idempotent_and_day_scan_prunes(spark, data_root):
    folder = f"{data_root}/odd"
    stored = table.compact_landing(read_landing(spark, folder))
    path = run_folder(spark, "table-test")
    table.write_table(stored, path)
    table.write_table(stored, path)
    back = spark.read.parquet(path)
    assert back.count() == stored.count()
    day = back.agg(F.min("poll_date")).first()[0]
    scan = landing.liveboard_day_scan(spark, folder, day)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(poll_date" in plan
    want = stored.where(F.to_date(F.col("timestamp")) == F.lit(day))
    assert fixed(scan) == fixed(want)


def test_load_job_writes_table_rejects_and_quarantine(spark, data_root):
    folder = f"{data_root}/odd"
    out = run_folder(spark, "load-test")
    clock = F.lit("2030-01-01 00:00:00").cast("timestamp")
    paths = liveboard.load_liveboard(spark, folder, out, clock)
    first = spark.read.parquet(paths["table"])
    assert "poll_date" in first.columns
    first_rows = fixed(first)
    assert first_rows == fixed(liveboard.liveboard_table(spark, folder))
    assert fixed(spark.read.parquet(paths["table"])) == fixed(table.liveboard_rows(liveboard.fused_rows(spark, folder)))
    n_rejects = spark.read.parquet(paths["rejects"]).count()
    assert n_rejects == liveboard.rejected_rows(spark, folder).count()
    assert spark.read.parquet(paths["quarantine"]).count() == liveboard.corrupt_records(spark, folder).count()
    liveboard.load_liveboard(spark, folder, out, clock)
    assert fixed(spark.read.parquet(paths["table"])) == first_rows
    assert spark.read.parquet(paths["rejects"]).count() == n_rejects


def test_merge_keeps_table_order_for_new_rows_and_landing_order_for_old(spark, data_root):
    folder = f"{data_root}/odd"
    clock = F.lit("2030-01-01 00:00:00").cast("timestamp")
    fused = liveboard.fused_rows(spark, folder, clock)
    landing_rows = read_landing(spark, folder)
    merged = table.merge_into(landing_rows, fused)
    new_table = table.liveboard_rows(fused)
    new_keys = new_table.select("timestamp", "id", "vehicle")
    assert fixed(merged.join(new_keys, ["timestamp", "id", "vehicle"], "left_semi")) == fixed(new_table)
    old_only = table.compact_landing(landing_rows).join(new_keys, ["timestamp", "id", "vehicle"], "left_anti")
    assert fixed(merged.join(new_keys, ["timestamp", "id", "vehicle"], "left_anti")) == fixed(old_only)


def test_many_pollers_at_one_station_give_the_same_table(spark, tmp_path):
    # 40 pollers see the same 20 trains within one minute; each pair of boards matches.
    trains = [train(f"IC{k}", "3", delay=str(60 * (k % 3))) for k in range(20)]
    docs = [board(d, T0 + i, "HUB", trains) for i in range(40) for d in ("arrival", "departure")]
    docs += [board("arrival", T0 + 5, "HUB", trains), board("departure", T0 + 70, "HUB", trains)]
    shuffled = co_partition(boards.board_entries(log_frame(spark, docs)))
    every, few = merge_sides(join_sides(shuffled)), merge_sides(join_sides(contenders(shuffled)))
    fixed = [c for c in TABLE_COLUMNS if not c.startswith("loaded_at")]
    assert every.count() > 32_000 and few.count() == 820
    want = sorted(table.liveboard_rows(every).select(fixed).collect(), key=repr)
    assert sorted(table.liveboard_rows(few).select(fixed).collect(), key=repr) == want
    assert "Exchange" not in few._jdf.queryExecution().executedPlan().toString()


def test_second_load_keeps_rejects_of_the_first(spark, tmp_path):
    out = str(tmp_path / "load")
    for day in range(2):
        values = [board("arrival", T0 + 86_400 * day, "ST1", [train(None, "1"), train("IC1", "1")]), "{oops"]
        folder = write_folder(spark, log_frame(spark, values, published=[T0 + 86_400 * day] * 2), str(tmp_path / f"day{day}"))
        for _ in range(2):
            paths = liveboard.load_liveboard(spark, folder, out)
    assert [spark.read.parquet(paths[p]).count() for p in ("table", "rejects", "quarantine")] == [2, 2, 2]


def table_rows(spark, *rows):
    """Table rows from (day, vehicle, platform)."""
    some = spark.createDataFrame([(dt.datetime(2024, 1, d), v, p) for d, v, p in rows], "timestamp timestamp, vehicle string, platform string")
    none = {c: F.lit(None).cast(TABLE_SCHEMA[c].dataType) for c in TABLE_COLUMNS if c not in some.columns}
    return some.withColumns(none | {"id": F.lit("ST1")}).select(*TABLE_COLUMNS)


def test_upsert_rewrites_only_touched_days(spark, tmp_path):
    stored = table.KeyedTable(spark, str(tmp_path))
    stored.upsert(table_rows(spark, (1, "IC1", "1"), (2, "IC1", "1"), (2, "IC2", "1")), 0)
    files = {p.name for p in (tmp_path / "table" / "poll_date=2024-01-01").glob("*.parquet")}
    stored.upsert(table_rows(spark, (2, "IC1", "2"), (3, "IC1", "1")), 1)
    stored.upsert(table_rows(spark, (2, "IC1", "9")), 0)  # a batch applied before
    got = sorted((r.timestamp.day, r.vehicle, r.platform) for r in stored.read().collect())
    assert got == [(1, "IC1", "1"), (2, "IC1", "2"), (2, "IC2", "1"), (3, "IC1", "1")]
    assert files == {p.name for p in (tmp_path / "table" / "poll_date=2024-01-01").glob("*.parquet")}


def test_upsert_adds_new_keys_without_rewriting_their_day(spark, tmp_path):
    def files():
        return {p.name for p in (tmp_path / "table" / "poll_date=2024-01-01").glob("*.parquet")}
    stored = table.KeyedTable(spark, str(tmp_path))
    stored.upsert(table_rows(spark, (1, "IC1", "1")), 0)
    first = files()
    stored.upsert(table_rows(spark, (1, "IC2", "1")), 1)
    assert first < files()
    assert sorted(r.vehicle for r in stored.read().collect()) == ["IC1", "IC2"]
