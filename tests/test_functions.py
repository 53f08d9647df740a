from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from playstar.functions import complete_release_date, parse_played_at, play_key, release_date_precision


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


def test_play_key_hashes_raw_text_and_writes_none(spark):
    df = spark.createDataFrame([("t1", "2022-09-11T08:15:30.123Z"), (None, "2022-09-11T08:15:30.123Z")],
                               "t string, p string")
    keys = [r[0] for r in df.select(play_key("t", "p")).collect()]
    assert keys == ["e62adceb893ffd95cacee492c2d8fa42", "f309a5b4377914aa679495951b9a2880"]


def test_release_dates_complete_or_null(spark):
    cases = {"2000": dt.date(2000, 1, 1), "2020-01": dt.date(2020, 1, 1), "2020-1": dt.date(2020, 1, 1),
             "2019-06-21": dt.date(2019, 6, 21), "2019-6-2": dt.date(2019, 6, 2)}
    for bad in [None, "", "-", "2020-", "99", "0000", "20200", "2020-13", "2021-02-30", "2020-01-01 junk",
                "2020\n", " 2020"]:
        cases[bad] = None
    for raw, expected in cases.items():
        assert _one(spark, complete_release_date, raw) == expected, raw


def test_release_date_precision(spark):
    expected = {None: "missing", "2020-": "invalid", "2020-01": "month", "2000": "year", "2019-06-21": "day"}
    for raw, precision in expected.items():
        assert _one(spark, release_date_precision, raw) == precision


def test_played_at_parses_wall_clock_or_null(spark):
    cases = {
        "2022-09-11T08:15:30.1Z": dt.datetime(2022, 9, 11, 8, 15, 30, 100000),
        "2022-09-11T08:15:30.123456Z": dt.datetime(2022, 9, 11, 8, 15, 30, 123456),
        "2022-09-11T08:15:30Z": dt.datetime(2022, 9, 11, 8, 15, 30),
    }
    for bad in ["2022-09-11T08:15:30.123+02:00", "2022-02-30T08:15:30.123Z", "2022-09-11", None,
                "2022-09-11 08:15:30Z", "2022-09-11T24:00:00Z", "2022-09-11T08:15:30.1234567Z", "junk"]:
        cases[bad] = None
    for raw, expected in cases.items():
        assert _one(spark, parse_played_at, raw) == expected, raw


def test_played_at_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2022-03-13T02:30:00.123Z",)], "x string")
        value = df.select(parse_played_at("x").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert value == "2022-03-13 02:30:00.123"
