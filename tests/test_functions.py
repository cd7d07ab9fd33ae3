"""Column functions on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from velodock.functions import (
    as_count,
    is_usable_city_code,
    lower_name,
    station_key,
    statement_date,
)


def test_counts_accept_integral_numbers_and_numeric_text(spark):
    rows = [("12",), ("12.0",), (" 12",), ("abc",), (None,), ("99999999999",), ("-3",)]
    df = spark.createDataFrame(rows, "t string").select(as_count("t").alias("n"))
    assert [r.n for r in df.collect()] == [12, 12, 12, None, None, None, -3]


def test_station_key_never_dangles(spark):
    rows = [("2", "12"), ("2", None), ("1", " 7 ")]
    df = spark.createDataFrame(rows, "p string, c string").select(station_key("p", "c").alias("k"))
    assert [r.k for r in df.collect()] == ["2-12", None, "1- 7 "]


def test_statement_date_ignores_offset_and_session_zone(spark):
    rows = [("2025-03-02T00:30:00+01:00",), ("2025-13-02T00:00:00",), ("2025-3-2",), (None,),
            ("2025-03-30T23:59:59-05:00",)]
    df = spark.createDataFrame(rows, "t string")
    expected = [dt.date(2025, 3, 2), None, None, None, dt.date(2025, 3, 30)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r.d for r in df.select(statement_date("t").alias("d")).collect()]
            assert got == expected, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_usable_city_codes(spark):
    rows = [("0",), ("00",), ("2A004",), ("01001",), (None,), ("99999",), ("000",)]
    df = spark.createDataFrame(rows, "c string").select(is_usable_city_code("c").alias("ok"))
    assert [r.ok for r in df.collect()] == [False, False, True, True, False, True, False]


def test_lower_name_keeps_accents_and_spaces(spark):
    rows = [("ÉCOLE",), (" Paris",), ("PARIS",), (None,)]
    df = spark.createDataFrame(rows, "n string").select(lower_name("n").alias("l"))
    assert [r.l for r in df.collect()] == ["école", " paris", "paris", None]
    assert df.where(F.col("l").isin(["paris"])).count() == 1
