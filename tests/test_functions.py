"""Shared expressions: time arithmetic, ratios, and the loaders' value parsing."""

import datetime as dt

from pyspark.sql import functions as F

from clickscope.functions import safe_ratio, utc_date, utc_hour, week_start
from clickscope.functions.timeexpr import floor_div
from clickscope.sources.landing import parse_integer, parse_number, parse_timestamp

UTC = dt.timezone.utc


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


def test_floor_division_rounds_down_for_negatives(spark):
    df = spark.createDataFrame([(-1,), (-3600,), (-3601,), (0,), (3599,), (3600,)], "v long")
    assert [r.q for r in df.select(floor_div("v", 3600).alias("q")).collect()] == [-1, -1, -2, 0, 0, 1]


def test_utc_day_and_hour(spark):
    ts = dt.datetime(2024, 1, 31, 23, 59, 59, 999999, tzinfo=UTC)
    assert _one(spark, utc_date("t"), ts, "t timestamp") == dt.date(2024, 1, 31)
    assert _one(spark, utc_hour("t"), ts, "t timestamp") == dt.datetime(2024, 1, 31, 23)
    before_epoch = dt.datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    assert _one(spark, utc_date("t"), before_epoch, "t timestamp") == dt.date(1969, 12, 31)
    assert _one(spark, utc_date("t"), None, "t timestamp") is None


def test_week_starts_on_monday(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 15)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.w for r in df.select(week_start("d").alias("w")).collect()]
    assert got == [d - dt.timedelta(days=d.weekday()) for d in days]


def test_safe_ratio_is_null_on_zero_or_null(spark):
    df = spark.createDataFrame([(1, 2), (1, 0), (None, 3), (3, None)], "a long, b long")
    assert [r.x for r in df.select(safe_ratio("a", "b").alias("x")).collect()] == [0.5, None, None, None]


def test_integer_parsing(spark):
    cases = {"42": 42, "  -7 ": -7, "+5": 5, "1.0": None, "abc": None, "9223372036854775807": 2 ** 63 - 1,
             "9223372036854775808": None, "1 2": None, " 12": 12,
             # A no-break space is not a space to trim.
             "\u00a012": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_integer(F.col("s")).alias("v")).collect()}
    assert got == cases


def test_number_parsing(spark):
    cases = {"1.5": 1.5, "-2": -2.0, ".5": 0.5, "3.": 3.0, "1e3": 1000.0, "2.5E-1": 0.25, "NaN": None,
             "Infinity": None, "1,5": None, "": None, "0x10": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_number(F.col("s")).alias("v")).collect()}
    assert got == cases


def test_timestamp_parsing_reads_utc(spark):
    cases = {
        "2024-01-05T10:00:00": dt.datetime(2024, 1, 5, 10),
        "2024-01-05 10:00:00": dt.datetime(2024, 1, 5, 10),
        "2024-01-05 10:00:00.5": dt.datetime(2024, 1, 5, 10, 0, 0, 500000),
        "2024-01-05T10:00:00.123456": dt.datetime(2024, 1, 5, 10, 0, 0, 123456),
        "2024-01-05T10:00:00.1234567": None,
        "2024-02-30 10:00:00": None,
        "2024-01-05": None,
        "05/01/2024 10:00": None,
        " 2024-01-05 10:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_timestamp(F.col("s")).alias("v")).collect()}
    assert got == cases
