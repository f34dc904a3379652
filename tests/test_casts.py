import datetime as dt

import pytest
from pyspark.sql import functions as F

from quaywatch.functions.casts import epoch_to_timestamp, flag, lenient_int, lenient_float
from quaywatch.functions.time import utc_date, utc_hour, utc_minute

DELAYS = [("60", 60), (" 60 ", 60), ("60.9", 60), ("-60", -60), ("+7", 7), ("n/a", None), ("", None),
          ("1e3", None), ("2147483648", None), ("60.", 60), (None, None)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_int_in_both_ansi_modes(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(t,) for t, _ in DELAYS], "t string")
        got = [r[0] for r in df.select(lenient_int("t")).collect()]
        assert got == [want for _, want in DELAYS]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_epochs_are_64_bit_and_range_checked(spark):
    df = spark.createDataFrame([("2147483648",), ("1704067205",), ("99999999999999",), ("x",)], "t string")
    got = [r[0] for r in df.select(epoch_to_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2038, 1, 19, 3, 14, 8)
    assert got[1] == dt.datetime(2024, 1, 1, 0, 0, 5)
    assert got[2] is None and got[3] is None


def test_float_and_flag(spark):
    df = spark.createDataFrame([("4.15", "1"), ("abc", "0"), (None, "x")], "x string, f string")
    rows = df.select(lenient_float("x").alias("x"), flag("f").alias("f")).collect()
    assert abs(rows[0].x - 4.15) < 1e-6 and rows[1].x is None and rows[2].x is None
    assert [r.f for r in rows] == [True, False, None]


def test_utc_truncation_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(1704067199 + 3600 * 5,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        r = df.select(F.unix_seconds(utc_minute("t")).alias("m"), F.unix_seconds(utc_hour("t")).alias("h"),
                      utc_date("t").alias("d")).first()
        assert r.m == 1704067199 + 3600 * 5 - 59
        assert r.h == 1704067200 + 3600 * 4
        assert r.d == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_reports_do_not_depend_on_session_zone(spark, data_root):
    from quaywatch.plans import boards, calls

    folder = f"{data_root}/sf0.001"

    def epochs(df):
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return sorted(map(repr, df.select(cols).collect()))

    want = [epochs(calls.delay_by_station_hour(spark, folder)), epochs(boards.poll_gaps(spark, folder)),
            epochs(calls.punctuality_daily(spark, folder))]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = [epochs(calls.delay_by_station_hour(spark, folder)), epochs(boards.poll_gaps(spark, folder)),
               epochs(calls.punctuality_daily(spark, folder))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want
