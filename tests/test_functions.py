"""Typing and derived-measure expressions on hand-picked odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelflow.functions import (
    distance_bucket,
    epoch_seconds,
    is_late,
    iso_week_year,
    minutes_between,
    normalize_status,
    parse_capacity,
    parse_int_truncated,
    parse_iso_date,
    parse_iso_timestamp,
    parse_number,
    pct,
    r2,
)


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-09-08T11:49:00", dt.datetime(2026, 9, 8, 11, 49)),
        ("2026-09-08 11:49:00", dt.datetime(2026, 9, 8, 11, 49)),
        ("2026-09-08T11:49:00Z", dt.datetime(2026, 9, 8, 11, 49)),
        ("2026-09-09T07:24:00+05:30", dt.datetime(2026, 9, 9, 1, 54)),
        ("2026-09-25T23:47:00-03:00", dt.datetime(2026, 9, 26, 2, 47)),
        ("2026-09-08T08:10:00.250000", dt.datetime(2026, 9, 8, 8, 10, 0, 250000)),
        ("2026-09-08T08:10:00.1234567Z", dt.datetime(2026, 9, 8, 8, 10, 0, 123456)),
        ("2026-02-30T10:00:00", None),
        ("2026-09-08T24:00:00", None),
        ("19/09/2026 08:15", None),
        ("2026-09-08", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_iso_timestamps(spark, text, expected):
    assert _one(spark, parse_iso_timestamp("s"), text) == expected


def test_timestamps_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert _one(spark, parse_iso_timestamp("s"), "2026-09-08T11:49:00Z") == dt.datetime(2026, 9, 8, 11, 49)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "text,number,whole,capacity",
    [(" 12.0 ", 12.0, 12, 12), ("2.7", 2.7, 2, 2), ("-1.5", -1.5, -1, -1), ("\t3", 3.0, 3, 3),
     ("1,000", None, None, None), ("n/a", None, None, None), ("", None, None, None), ("NaN", None, None, None),
     ("500.0", 500.0, 500, 500)],
)
def test_numbers(spark, text, number, whole, capacity):
    assert _one(spark, parse_number("s"), text) == number
    assert _one(spark, parse_int_truncated("s"), text) == whole
    assert _one(spark, parse_capacity("s"), text) == capacity


def test_dates_and_status(spark):
    assert _one(spark, parse_iso_date("s"), "2024-01-05") == dt.date(2024, 1, 5)
    assert _one(spark, parse_iso_date("s"), "05/01/2024") is None
    assert _one(spark, normalize_status("s"), " delivered ") == "DELIVERED"
    assert _one(spark, normalize_status("s"), "\tDELIVERED") == "\tDELIVERED"


def test_rounding_is_half_up(spark):
    df = spark.range(1)
    row = df.select(r2(F.lit(1.005)).alias("a"), r2(F.lit(23.725)).alias("b"), r2(F.lit(-2.345)).alias("c"),
                    pct(F.lit(1), F.lit(3)).alias("d"), pct(F.lit(1), F.lit(0)).alias("e")).first()
    assert (row.a, row.b, row.c, row.d, row.e) == (1.01, 23.73, -2.35, 33.33, None)


def test_minutes_floor_each_time(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 8, 0, 59, 900000), dt.datetime(2026, 1, 1, 8, 1, 0, 100000))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    row = df.select(minutes_between("a", "b").alias("m"), epoch_seconds("a").alias("s")).first()
    assert row.m == pytest.approx(1 / 60)
    assert row.s == 1767254459


def test_late_flag_and_buckets(spark):
    df = spark.createDataFrame([(15.0, 9.99), (15.5, 10.0), (None, None), (60.0, -1.0), (1.0, 50.0)], "d double, km double")
    got = [(r.l, r.b) for r in df.select(is_late("d").alias("l"), distance_bucket("km").alias("b")).collect()]
    assert got == [(False, "0-10km"), (True, "10-25km"), (False, "50km+"), (True, "0-10km"), (False, "50km+")]


def test_iso_week_year(spark):
    df = spark.createDataFrame([(dt.date(2027, 1, 1),), (dt.date(2026, 12, 28),), (dt.date(2024, 12, 30),)], "d date")
    assert [r.y for r in df.select(iso_week_year("d").alias("y")).collect()] == [2026, 2026, 2025]


def test_free_text_and_trailing_newlines_are_null_not_errors(spark):
    # Made-up junk: text that looks like an offset at its end, and values followed by a newline.
    junk = ["delivered to the wrong door-later", "2026-09-01T10:00:00+ab:cd", "2026-09-01T10:00:00\n", "2026-09-01\n", "x" * 5000 + "-12:zz"]
    df = spark.createDataFrame([(j,) for j in junk], "s string")
    rows = df.select(parse_iso_timestamp("s").alias("t"), parse_iso_date("s").alias("d")).collect()
    assert all(r["t"] is None and r["d"] is None for r in rows)
