"""Join and key cases: which fused rows two boards give, and which row a key keeps."""

import pytest
from pyspark.sql import functions as F

from quaywatch.functions.schemas import TABLE_COLUMNS
from quaywatch.operators import boards, table
from quaywatch.operators.align import merge_sides, minute_join
from tests.builders import T0, board, log_frame, train


def fuse(spark, calls, delays_by_position=True):
    """``calls``: (direction, seconds after T0, station, vehicle, platform), one board per call.

    Delays are 60 s times the call's position, or a value derived from the call itself.
    """
    def delay(i, call):
        return str(i * 60) if delays_by_position else str(60 * (call[1] + len(call[4] or "")))
    docs = [board(c[0], T0 + c[1], c[2], [train(c[3], c[4], delay=delay(i, c))]) for i, c in enumerate(calls)]
    return merge_sides(minute_join(boards.board_entries(log_frame(spark, docs))), F.lit(None).cast("timestamp"))


A, D = "arrival", "departure"
CASES = [
    ("through train", [(A, 5, "ST1", "IC1", "3"), (D, 7, "ST1", "IC1", "3")], 1, 1),
    ("terminates", [(A, 5, "ST1", "IC1", "3")], 1, 1),
    ("originates", [(D, 7, "ST1", "IC1", "3")], 1, 1),
    ("minute boundary", [(A, 59, "ST1", "IC1", "3"), (D, 60, "ST1", "IC1", "3")], 2, 2),
    ("ends of a minute", [(A, 0, "ST1", "IC1", "3"), (D, 59, "ST1", "IC1", "3")], 1, 1),
    ("other station", [(A, 5, "ST1", "IC1", "3"), (D, 7, "ST2", "IC1", "3")], 2, 2),
    ("platform change", [(A, 5, "ST1", "IC1", "3"), (D, 7, "ST1", "IC1", "4")], 2, 2),
    ("same second", [(A, 5, "ST1", "IC1", "3"), (D, 5, "ST1", "IC1", "4")], 2, 1),
    ("null platforms", [(A, 5, "ST1", "IC1", None), (D, 7, "ST1", "IC1", None)], 2, 2),
    ("repeated poll", [(A, 5, "ST1", "IC1", "3"), (D, 7, "ST1", "IC1", "3"), (D, 40, "ST1", "IC1", "3")], 2, 1),
    ("both repeated", [(A, 5, "ST1", "IC1", "3"), (A, 35, "ST1", "IC1", "3"), (D, 7, "ST1", "IC1", "3"),
                       (D, 40, "ST1", "IC1", "3")], 4, 2),
    ("null vehicle", [(A, 5, "ST1", None, "3")], 1, 0),
]


@pytest.mark.parametrize("name,calls,joined,stored", CASES, ids=[c[0] for c in CASES])
def test_join_and_key_cases(spark, name, calls, joined, stored):
    fused = fuse(spark, calls)
    assert fused.count() == joined
    assert table.liveboard_rows(fused).count() == stored


def test_shared_columns_take_arrival_then_departure(spark):
    rows = fuse(spark, [(A, 5, "ST1", "IC1", "3"), (D, 7, "ST1", "IC1", "3")]).collect()
    r = rows[0]
    assert r.timestamp.second == 5 and r.idarr == "ST10" and r.iddep == "ST10"
    assert (r.delayarr, r.delaydep) == (0, 60)
    only_dep = fuse(spark, [(D, 7, "ST1", "IC1", "3")]).first()
    assert only_dep.timestamp.second == 7 and only_dep.id == "ST1" and only_dep.idarr is None


def test_key_collision_prefers_departure_then_latest_departure_poll(spark):
    same_second = table.liveboard_rows(fuse(spark, [(A, 5, "ST1", "IC1", "3"), (D, 5, "ST1", "IC1", "4")]))
    assert same_second.first().platform == "4"
    repoll = table.liveboard_rows(fuse(spark, [(A, 5, "ST1", "IC1", "3"), (D, 7, "ST1", "IC1", "3"),
                                               (D, 40, "ST1", "IC1", "3")])).first()
    assert repoll.timedep is not None and repoll.delaydep == 120


def test_rejects_name_first_null_key_part(spark):
    fused = fuse(spark, [(A, 5, "ST1", None, "3"), (A, 5, None, "IC1", "3")])
    reasons = sorted(r.reason for r in table.rejects(fused).collect())
    assert reasons == ["null_id", "null_vehicle"]


def test_resolution_ignores_input_order(spark):
    calls = [(A, 5, "ST1", "IC1", "3"), (D, 5, "ST1", "IC1", "4"), (D, 5, "ST1", "IC1", "3"),
             (A, 5, "ST1", "IC1", "4")]
    cols = [c for c in TABLE_COLUMNS if c not in ("loaded_at", "loaded_at_df")]
    a = table.liveboard_rows(fuse(spark, calls, False)).select(cols).collect()
    b = table.liveboard_rows(fuse(spark, list(reversed(calls)), False)).select(cols).collect()
    assert a == b


def test_minute_join_parses_once_and_adds_no_shuffle(spark):
    calls = [(A, 5, "ST1", "IC1", "3"), (D, 7, "ST1", "IC1", "3")]
    docs = [board(d, T0 + s, st, [train(v, p)]) for d, s, st, v, p in calls]
    joined = minute_join(boards.board_entries(log_frame(spark, docs)))
    assert joined.count() == 1
    plan = joined._jdf.queryExecution().executedPlan().toString()
    # Both sides scan the bucketed entries table; the join itself needs no exchange
    # and the JSON documents are not parsed again.
    assert "Exchange" not in plan
    assert "from_json" not in plan
