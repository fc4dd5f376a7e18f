"""Hand-sized cases for the Column helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from routewise.functions.scalars import (
    direction_of,
    epoch_seconds,
    lat_lon,
    parse_int_truncating,
    segment_of,
    source_name,
    time_of_day,
    to_local,
)


# Route ids, coordinates, paths and times in this file are made up for the test.


def test_route_decoding(spark):
    df = spark.createDataFrame([(1,), (200,), (201,), (401,), (None,)], "route_id bigint")
    got = [tuple(r) for r in df.select(segment_of("route_id"), direction_of("route_id")).collect()]
    assert got == [(1, 1), (200, 1), (1, 2), (201, 2), (None, None)]


def test_lat_lon_pieces(spark):
    texts = ["32.1,34.8", "32.1, 34.8", "32.1", "1,2,3", "junction", None, " -3.5 , .25 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    y, x = lat_lon("t")
    got = [tuple(r) for r in df.select(y, x).collect()]
    assert got == [
        (32.1, 34.8),
        (32.1, 34.8),
        (32.1, None),
        (1.0, 2.0),
        (None, None),
        (None, None),
        (-3.5, 0.25),
    ]


def test_road_numbers_truncate(spark):
    df = spark.createDataFrame([(" 4 ",), ("6.0",), ("n/a",), (None,), ("7.9",), ("-2.5",)], "r string")
    got = [r[0] for r in df.select(parse_int_truncating("r")).collect()]
    assert got == [4, 6, None, None, 7, -2]


def test_local_time_follows_summer_time(spark):
    utc = [
        dt.datetime(2017, 1, 15, 22, 30),
        dt.datetime(2017, 7, 15, 22, 30),
        dt.datetime(2017, 10, 28, 22, 30),
        dt.datetime(2017, 10, 28, 23, 30),
    ]
    df = spark.createDataFrame([(t,) for t in utc], "ts timestamp_ntz")
    got = [r[0] for r in df.select(to_local("ts")).collect()]
    assert got == [
        dt.datetime(2017, 1, 16, 0, 30),
        dt.datetime(2017, 7, 16, 1, 30),
        dt.datetime(2017, 10, 29, 1, 30),
        dt.datetime(2017, 10, 29, 1, 30),
    ]


def test_local_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 1, 15, 22, 30, 0, 500000),)], "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(to_local("ts"), epoch_seconds("ts"), time_of_day("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == dt.datetime(2017, 1, 16, 0, 30, 0, 500000)
    assert row[1] == 1484519400.5
    assert row[2] == 22 * 3600 + 30 * 60 + 0.5


def test_source_names(spark):
    paths = ["/x/a b.accdb", "/x/a b.laccdb", "/x/v1.2.accdb", "/x/גל.accdb", "/x/short", "noslash.accdb"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [r[0] for r in df.select(source_name("path")).collect()]
    assert got == ["a b", "a b.", "v1.2", "גל", "", "noslash"]


def test_null_ts_gives_null_times(spark):
    df = spark.createDataFrame([(None,)], "ts timestamp_ntz")
    row = df.select(epoch_seconds("ts"), to_local("ts"), time_of_day("ts"), F.col("ts").cast("date")).first()
    assert tuple(row) == (None, None, None, None)
